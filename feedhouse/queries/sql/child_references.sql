SELECT 'dish' AS child_table, feed, row_no, dish_id AS child_id, restaurant_id FROM merge_dishes
UNION ALL SELECT 'review', feed, row_no, rating_id, restaurant_id FROM merge_reviews

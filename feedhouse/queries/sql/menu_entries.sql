SELECT 'primary' AS feed, 'B_' AS prefix, row_no, dish_id, item_name, restaurant_id, price, fetched_at
FROM primary_dishes
UNION ALL SELECT 'secondary', 'F_', row_no, dish_id, dish_name, restaurant_id, price, fetched_at FROM secondary_dishes

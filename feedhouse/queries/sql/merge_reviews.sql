SELECT 'primary' AS feed, row_no, 'BR_' || rating_id AS rating_id, 'B_' || restaurant_id AS restaurant_id, user_id,
       rating, review_text, review_time
FROM clean_primary_reviews
UNION ALL
SELECT 'secondary', row_no, 'FR_' || rating_id, 'F_' || restaurant_id, user_id, rating, review_text, review_time
FROM clean_secondary_reviews

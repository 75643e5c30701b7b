SELECT feed, row_no, rating_id, coalesce(primary_id, restaurant_id) AS restaurant_id, user_id, rating,
       review_text AS feedback, review_time
FROM merge_reviews LEFT JOIN match_entities ON secondary_id = restaurant_id

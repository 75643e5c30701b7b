SELECT rating_id, restaurant_id, user_id, rating, feedback, review_time, @day_first(review_time) AS review_date,
       feed, row_no
FROM build_reviews WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY row_no) = 1

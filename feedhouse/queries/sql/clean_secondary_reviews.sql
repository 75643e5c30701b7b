SELECT row_no, rating_id, restaurant_id, 'FU_' || user_id AS user_id, user_name, platform_id,
       @number(rating) AS rating, review_text,
       CASE WHEN review_time IN ('', 'NaT') THEN NULL
            WHEN regexp_full_match(review_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN review_time
            ELSE coalesce(@general_date(review_time), review_time) END AS review_time
FROM secondary_reviews

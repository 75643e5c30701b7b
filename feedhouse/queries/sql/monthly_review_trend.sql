WITH months AS (
    SELECT city_name, date_trunc('month', review_date)::DATE AS month_start, count(*) AS reviews,
           count(DISTINCT user_id) AS reviewers, avg(rating) AS mean_rating
    FROM final_reviews JOIN named_restaurants USING (restaurant_id) WHERE review_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, coalesce(earlier.reviews, 0) AS previous_reviews
FROM months m
LEFT JOIN months earlier ON earlier.city_name = m.city_name AND earlier.month_start = m.month_start - INTERVAL 1 MONTH

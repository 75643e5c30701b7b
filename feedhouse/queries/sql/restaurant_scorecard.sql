WITH menus AS (
    SELECT restaurant_id, count(*) AS dishes, median(price) FILTER (price > 0) AS median_price
    FROM final_dishes GROUP BY 1
), feedback AS (
    SELECT restaurant_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(rating) AS mean_rating,
           max(review_date) AS last_review_date
    FROM final_reviews GROUP BY 1
)
SELECT restaurant_id, restaurant_name, review_count AS stated_reviews, coalesce(dishes, 0) AS dishes, median_price,
       coalesce(reviews, 0) AS reviews, coalesce(reviewers, 0) AS reviewers, mean_rating, last_review_date
FROM final_restaurants LEFT JOIN menus USING (restaurant_id) LEFT JOIN feedback USING (restaurant_id)

WITH candidates AS (
    SELECT district_name, restaurant_id, count(*) AS reviews, avg(rating) AS mean_rating
    FROM final_reviews JOIN named_restaurants USING (restaurant_id)
    WHERE district_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT district_name,
       row_number() OVER (PARTITION BY district_name
                          ORDER BY round(mean_rating, 6) DESC, reviews DESC, restaurant_id)::INT AS rank,
       restaurant_id, reviews, mean_rating
FROM candidates QUALIFY rank <= 10

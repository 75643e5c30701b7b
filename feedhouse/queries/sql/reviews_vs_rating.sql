SELECT review_count, restaurant_rating, count(*) AS restaurants FROM final_restaurants GROUP BY 1, 2

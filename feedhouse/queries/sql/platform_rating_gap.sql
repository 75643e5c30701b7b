SELECT restaurant_id, arg_min(restaurant_rating, unique_id) FILTER (platform_id = 1) AS primary_rating,
       arg_min(restaurant_rating, unique_id) FILTER (platform_id = 2) AS secondary_rating,
       count(*) FILTER (platform_id = 2) AS secondary_listings, secondary_rating - primary_rating AS gap
FROM final_platform_ratings GROUP BY 1 HAVING count(DISTINCT platform_id) = 2

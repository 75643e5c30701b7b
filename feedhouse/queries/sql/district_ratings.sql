SELECT district_name, count(*) AS restaurants, avg(restaurant_rating) AS mean_rating
FROM named_restaurants WHERE district_name IS NOT NULL GROUP BY 1

SELECT city_name, count(*) AS restaurants, avg(restaurant_rating) AS mean_rating FROM named_restaurants GROUP BY 1

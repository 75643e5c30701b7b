WITH boxes AS (
    SELECT food_type_name, count(*) AS restaurants, quantile_cont(restaurant_rating, 0.25) AS q1,
           quantile_cont(restaurant_rating, 0.5) AS median, quantile_cont(restaurant_rating, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM named_restaurants GROUP BY 1
)
SELECT food_type_name, restaurants, q1, median, q3,
       least(q1, min(restaurant_rating) FILTER (restaurant_rating >= low)) AS whisker_low,
       greatest(q3, max(restaurant_rating) FILTER (restaurant_rating <= high)) AS whisker_high,
       count(*) FILTER (restaurant_rating NOT BETWEEN low AND high) AS outliers
FROM named_restaurants JOIN boxes USING (food_type_name) GROUP BY 1, 2, 3, 4, 5

WITH places AS (
    SELECT city_name AS city, coalesce(district_name, 'Unknown') AS district,
           if(secondary_id IS NULL, restaurant_rating, NULL) AS rating
    FROM named_restaurants LEFT JOIN match_entities ON secondary_id = restaurant_id
)
SELECT CASE grouping(city, district) WHEN 0 THEN 'district' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       coalesce(city, '') AS city_name, coalesce(district, '') AS district_name, count(*) AS listings,
       count(rating) AS places, avg(rating) AS mean_rating
FROM places GROUP BY ROLLUP (city, district)

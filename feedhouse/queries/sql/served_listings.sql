SELECT * FROM (
    SELECT * EXCLUDE (district_id, city_id)
             REPLACE (if(feed = 'primary' AND city_name = 'TP. Hồ Chí Minh', 'TP. HCM', city_name) AS city_name)
    FROM stacked_listings
) JOIN served_cities USING (city_name)

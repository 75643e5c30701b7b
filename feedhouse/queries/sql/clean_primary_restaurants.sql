WITH kept AS (
    SELECT r.*, CASE WHEN f.raw_value IS NULL THEN district_mapped ELSE f.new_value END AS district_name
    FROM (SELECT * FROM primary_restaurants WHERE COLUMNS(*) IS NOT NULL) r
    LEFT JOIN place_rules f ON f.rule_kind = 'district_fix' AND f.raw_value = district_mapped
), placed AS (
    SELECT kept.*, k.district_id, coalesce(k.city_name, 'Khác') AS city,
           min(row_no) OVER (PARTITION BY coalesce(k.city_name, 'Khác')) AS first_seen
    FROM kept LEFT JOIN known_districts k USING (district_name)
    WHERE kept.district_name IS NOT NULL
)
SELECT row_no, restaurant_id, restaurant_name, @number(latitude) AS latitude, @number(longitude) AS longitude, address,
       @number(restaurant_rating) AS restaurant_rating, coalesce(@whole(review_count), 0) AS review_count, platform_id,
       district_name, district_id, city AS city_name, dense_rank() OVER (ORDER BY first_seen) AS city_id
FROM placed

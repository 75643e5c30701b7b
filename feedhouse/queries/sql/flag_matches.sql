SELECT l.row_no, l.restaurant_id, restaurant_name, latitude, longitude, address, restaurant_rating, review_count,
       platform_id, l.district_name, district_id, city_name, city_id, l.restaurant_id[3:] AS original_id, std_name,
       std_address, primary_id IS NOT NULL AS is_duplicate, primary_id AS primary_equivalent
FROM served_listings l
JOIN normalize_match_keys k ON k.feed = l.feed AND k.row_no = l.row_no
JOIN build_districts d ON d.district_name IS NOT DISTINCT FROM l.district_name
LEFT JOIN match_entities ON secondary_id = l.restaurant_id
WHERE l.feed = 'secondary'

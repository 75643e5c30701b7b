SELECT feed, l.row_no, coalesce(c.row_no, 0) AS category_row_no, l.restaurant_id, restaurant_name, latitude, longitude,
       address, restaurant_rating, review_count, city_id, district_id,
       coalesce(@whole(merchant_category_id), 0) AS food_type_id
FROM served_listings l
JOIN build_districts d ON d.district_name IS NOT DISTINCT FROM l.district_name
LEFT JOIN primary_categories c ON 'B_' || c.restaurant_id = l.restaurant_id

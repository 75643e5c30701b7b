SELECT row_no, restaurant_id, restaurant_name, @number(latitude) AS latitude, @number(longitude) AS longitude, address,
       @number(restaurant_rating) AS restaurant_rating, coalesce(@whole(review_count), 0) AS review_count, platform_id,
       p.district_name, coalesce(d.district_id, 0) AS district_id, p.city_name, coalesce(c.city_id, 0) AS city_id
FROM secondary_restaurants JOIN standardize_places p USING (row_no)
LEFT JOIN ids_by_frequency c ON c.city_name = p.city_name
LEFT JOIN extend_dimension d ON d.district_name = lower(p.district_name)

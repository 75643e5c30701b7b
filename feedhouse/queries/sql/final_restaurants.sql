SELECT restaurant_id, restaurant_name, latitude, longitude, address, restaurant_rating, review_count, city_id,
       district_id, if(food_type_id IN (SELECT food_type_id FROM final_food_types), food_type_id, 1) AS food_type_id,
       feed, row_no
FROM build_restaurants WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY row_no, category_row_no) = 1

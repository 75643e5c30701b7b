SELECT * FROM final_restaurants JOIN served_cities USING (city_id) JOIN build_districts USING (district_id)
JOIN final_food_types USING (food_type_id)

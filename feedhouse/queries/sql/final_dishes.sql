SELECT * FROM unique_dishes WHERE restaurant_id IN (SELECT restaurant_id FROM final_restaurants)

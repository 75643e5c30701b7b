SELECT 'primary' AS feed, row_no, 'B_' || restaurant_id AS restaurant_id FROM primary_restaurants
UNION ALL SELECT 'secondary', row_no, 'F_' || restaurant_id FROM secondary_restaurants

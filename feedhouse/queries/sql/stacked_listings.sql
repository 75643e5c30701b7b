SELECT 'primary' AS feed, * REPLACE ('B_' || restaurant_id AS restaurant_id) FROM clean_primary_restaurants
UNION ALL
SELECT 'secondary', * REPLACE ('F_' || restaurant_id AS restaurant_id) FROM clean_secondary_restaurants

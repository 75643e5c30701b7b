SELECT 'city_restaurants' AS chart, city_name AS item, restaurants::DOUBLE AS value FROM city_stats
UNION ALL SELECT 'city_rating', city_name, mean_rating FROM city_stats
UNION ALL SELECT 'busiest_district', district_name, restaurants FROM busiest_districts
UNION ALL SELECT side || '_district', district_name, mean_rating FROM district_rating_extremes
UNION ALL SELECT 'food_type', food_type_name, restaurants FROM top_food_types
UNION ALL SELECT 'feedback_label', label, pairs FROM feedback_distribution
UNION ALL SELECT 'median_rating', food_type_name, median FROM rating_distribution

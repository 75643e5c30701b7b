SELECT 'city' AS table_name, 2::BIGINT AS row_count, 2::BIGINT AS distinct_keys
UNION ALL SELECT 'platform', 2, 2
UNION ALL SELECT 'district', count(*), count(DISTINCT district_id) FROM build_districts
UNION ALL SELECT 'food_type', count(*), count(DISTINCT food_type_id) FROM build_food_types
UNION ALL SELECT 'restaurant', count(*), count(DISTINCT restaurant_id) FROM build_restaurants
UNION ALL SELECT 'dish', count(*), count(DISTINCT dish_id) FROM build_dishes
UNION ALL SELECT 'user', count(*), count(DISTINCT user_id) FROM build_users
UNION ALL SELECT 'review', count(*), count(DISTINCT rating_id) FROM build_reviews
UNION ALL SELECT 'platform_rating', count(*), count(DISTINCT unique_id) FROM build_platform_ratings
UNION ALL SELECT 'restaurant_mapping', count(*), count(DISTINCT secondary_id) FROM match_entities
UNION ALL SELECT 'match_flag', count(*), count(DISTINCT row_no) FROM flag_matches

SELECT 'platform' AS table_name, 2::BIGINT AS row_count, 2::BIGINT AS distinct_keys
UNION ALL SELECT 'restaurants', count(*), count(DISTINCT restaurant_id) FROM merge_restaurants
UNION ALL SELECT 'platform_ratings', count(*), count(DISTINCT unique_id) FROM merge_platform_ratings
UNION ALL SELECT 'dishes', count(*), count(DISTINCT dish_id) FROM merge_dishes
UNION ALL SELECT 'reviews', count(*), count(DISTINCT rating_id) FROM merge_reviews
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM build_users

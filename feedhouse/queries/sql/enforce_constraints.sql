WITH entries AS (
    SELECT 'city' AS table_name, city_id::VARCHAR AS id, true AS usable FROM served_cities
    UNION ALL SELECT 'platform', unnest(['1', '2']), true
    UNION ALL SELECT 'district', district_id::VARCHAR, @null_cells() = 0 FROM build_districts
    UNION ALL SELECT 'food_type', if(food_type_id = 0, 1, food_type_id)::VARCHAR, true FROM build_food_types
              WHERE food_type_id <> 0 OR 1 NOT IN (SELECT food_type_id FROM build_food_types)
    UNION ALL SELECT 'food_type', '1', true WHERE NOT EXISTS (FROM build_food_types WHERE food_type_id IN (0, 1))
    UNION ALL SELECT 'restaurant', restaurant_id, @null_cells() = 0 FROM build_restaurants
    UNION ALL SELECT 'dish', dish_id, @null_cells() = 0 FROM strip_float_suffix
    UNION ALL SELECT 'user', user_id, @null_cells() = 0 FROM build_users
    UNION ALL SELECT 'review', rating_id, @null_cells() = 0 FROM build_reviews
    UNION ALL SELECT 'platform_rating', unique_id::VARCHAR, @null_cells() = 0 FROM build_platform_ratings
    UNION ALL SELECT 'restaurant_mapping', secondary_id, @null_cells() = 0 FROM match_entities
    UNION ALL SELECT 'match_flag', row_no::VARCHAR, @null_cells() = 0 FROM flag_matches
), copies AS (SELECT *, row_number() OVER (PARTITION BY table_name, id, usable) AS copy FROM entries)
SELECT table_name, count(usable) AS original_rows, count(*) FILTER (NOT usable) AS null_rows,
       count(*) FILTER (usable AND copy = 2) AS repeated_keys, count(*) FILTER (usable AND copy > 1) AS duplicate_rows,
       count(*) FILTER (usable AND copy = 1) AS final_rows
FROM build_initial_warehouse LEFT JOIN copies USING (table_name) GROUP BY table_name

WITH records(table_name, id, nulls, chars) AS (
    SELECT 'City', city_id::VARCHAR, 0, length(city_name) FROM served_cities
    UNION ALL SELECT 'District', district_id::VARCHAR, 0, length(district_name)
              FROM build_districts WHERE district_name IS NOT NULL
    UNION ALL SELECT 'Platform', unnest(['1', '2']), 0, length(unnest(['primary', 'secondary']))
    UNION ALL SELECT 'Food_type', food_type_id::VARCHAR, (food_type_name IS NULL)::INT, length(food_type_name)
              FROM final_food_types
    UNION ALL SELECT 'Restaurant', restaurant_id, 0, length(restaurant_id || restaurant_name || address)
              FROM final_restaurants
    UNION ALL SELECT 'Dish', dish_id, 0, length(dish_id || item_name || restaurant_id || category_id || category_name)
              FROM final_dishes
    UNION ALL SELECT 'User', user_id, 0, length(user_id || user_name) FROM final_users
    UNION ALL SELECT 'Review', rating_id, 0, length(rating_id || restaurant_id || user_id || feedback || review_time)
              FROM final_reviews
    UNION ALL SELECT 'Temp', unique_id::VARCHAR, 0, length(restaurant_id) FROM final_platform_ratings
    UNION ALL SELECT 'Feedback_label', feedback_label_id::VARCHAR, (label IS NULL)::INT + (rating_label IS NULL)::INT,
                     length(concat(label, rating_id))
              FROM sequence_ids
), layouts(table_name, header) AS (
    VALUES ('City', 'city_id,city_name'), ('District', 'district_id,district_name'),
           ('Platform', 'platform_id,platform_name'), ('Food_type', 'food_type_id,food_type_name'),
           ('Restaurant', 'restaurant_id,restaurant_name,latitude,longitude,address,restaurant_rating,review_count,'
                          || 'city_id,district_id,food_type_id'),
           ('Dish', 'dish_id,item_name,restaurant_id,category_id,category_name,price'),
           ('User', 'user_id,user_name,platform_id'),
           ('Review', 'rating_id,restaurant_id,user_id,rating,feedback,review_time'),
           ('Temp', 'UniqueID,restaurant_id,platform_id,restaurant_rating'),
           ('Feedback_label', 'feedback_label_id,label,rating_label,rating_id')
)
SELECT table_name, header, count(id) AS row_count, count(DISTINCT id) AS distinct_keys,
       coalesce(sum(nulls), 0)::BIGINT AS null_cells, coalesce(sum(chars), 0)::BIGINT AS text_length
FROM layouts LEFT JOIN records USING (table_name) GROUP BY 1, 2

WITH owned AS (
    SELECT r.*, coalesce(primary_id, restaurant_id) AS owner, @usable_position(r) AS is_placed,
           row_number() OVER (ORDER BY feed, row_no, category_row_no) AS turn
    FROM build_restaurants r LEFT JOIN match_entities ON secondary_id = restaurant_id WHERE restaurant_id IS NOT NULL
)
SELECT owner AS restaurant_id,
       first(restaurant_name ORDER BY turn) FILTER (@strip(restaurant_name) <> '') AS restaurant_name,
       first(address ORDER BY turn) FILTER (@strip(address) <> '') AS address,
       first(latitude ORDER BY turn) FILTER (is_placed) AS latitude,
       first(longitude ORDER BY turn) FILTER (is_placed) AS longitude,
       first(restaurant_rating ORDER BY turn) FILTER (restaurant_rating IS NOT NULL) AS restaurant_rating,
       first(city_id ORDER BY turn) AS city_id, first(district_id ORDER BY turn) AS district_id,
       coalesce(first(food_type_id ORDER BY turn)
                FILTER (food_type_id IN (SELECT food_type_id FROM final_food_types)), 1)
           AS food_type_id,
       list_sort(list(DISTINCT restaurant_id)) AS listing_ids
FROM owned GROUP BY owner

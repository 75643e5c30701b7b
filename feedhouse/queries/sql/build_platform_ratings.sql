WITH firsts AS (
    SELECT restaurant_id, restaurant_rating FROM build_restaurants
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY row_no) = 1
), entries AS (
    SELECT 1 AS block, '' AS id, row_no AS a, category_row_no AS b, restaurant_id, 1 AS platform_id, restaurant_rating
    FROM build_restaurants WHERE feed = 'primary'
    UNION ALL
    SELECT 2, '', row_no, 0, restaurant_id, 2, restaurant_rating
    FROM build_restaurants ANTI JOIN match_entities ON secondary_id = restaurant_id WHERE feed = 'secondary'
    UNION ALL
    SELECT 3, secondary_id, 1, 0, primary_id, 2, restaurant_rating
    FROM match_entities JOIN firsts ON restaurant_id = secondary_id
    UNION ALL
    SELECT 3, secondary_id, 2, 0, primary_id, 1, restaurant_rating
    FROM match_entities JOIN firsts ON restaurant_id = primary_id
)
SELECT row_number() OVER (ORDER BY block, id, a, b) AS unique_id, restaurant_id, platform_id::BIGINT AS platform_id,
       restaurant_rating
FROM entries

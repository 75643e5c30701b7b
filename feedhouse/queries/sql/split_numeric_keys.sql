SELECT row_no, restaurant_id, @whole(restaurant_id) AS restaurant_number,
       CASE WHEN restaurant_id IS NULL THEN 'missing' WHEN restaurant_number IS NULL THEN 'malformed'
            ELSE 'valid' END AS status
FROM primary_dishes

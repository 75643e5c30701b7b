WITH offending(check_name, table_name, row_no, evidence) AS (
    SELECT 'malformed_restaurant_id', 'primary_dishes', row_no, restaurant_id FROM split_numeric_keys
    WHERE status <> 'valid'
    UNION ALL SELECT 'float_dish_id', 'primary_dishes', row_no, dish_id FROM primary_dishes WHERE dish_id LIKE '%.0'
    UNION ALL SELECT 'float_dish_id', 'secondary_dishes', row_no, dish_id FROM secondary_dishes WHERE dish_id LIKE '%.0'
    UNION ALL SELECT 'null_user_name', 'primary_reviews', row_no, user_id FROM primary_reviews WHERE user_name IS NULL
    UNION ALL SELECT 'null_user_name', 'secondary_reviews', row_no, user_id
    FROM secondary_reviews WHERE user_name IS NULL
    UNION ALL SELECT 'empty_user_name', 'primary_reviews', row_no, user_id FROM primary_reviews WHERE user_name = ''
    UNION ALL SELECT 'empty_user_name', 'secondary_reviews', row_no, user_id FROM secondary_reviews WHERE user_name = ''
)
SELECT check_name, table_name, row_number() OVER (PARTITION BY check_name, table_name ORDER BY row_no)::INT AS rank,
       row_no, evidence, count(*) OVER (PARTITION BY check_name, table_name) AS violations
FROM offending QUALIFY rank <= 5

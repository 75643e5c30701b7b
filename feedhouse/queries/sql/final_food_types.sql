SELECT food_type_id, food_type_name
FROM (SELECT * FROM build_food_types WHERE food_type_id <> 0 UNION ALL SELECT NULL, 1, 'Unknown')
QUALIFY row_number() OVER (PARTITION BY food_type_id ORDER BY first_row_no NULLS LAST) = 1

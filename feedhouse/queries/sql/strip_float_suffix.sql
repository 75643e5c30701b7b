SELECT * REPLACE (regexp_replace(dish_id, '\.0$', '') AS dish_id,
                  regexp_replace(category_id, '\.0$', '') AS category_id)
FROM build_dishes

SELECT 'primary' AS feed, row_no, 'B_' || dish_id AS dish_id, item_name, 'B_' || restaurant_id AS restaurant_id,
       category_id, category_name, price
FROM clean_primary_dishes
UNION ALL
SELECT 'secondary', row_no, 'F_' || dish_id, item_name, 'F_' || restaurant_id, category_id, category_name, price
FROM clean_secondary_dishes

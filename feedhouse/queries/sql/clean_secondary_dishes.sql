SELECT row_no, dish_id, dish_name AS item_name, restaurant_id, dish_type_id AS category_id,
       dish_type_name AS category_name, @number(price) AS price, '1' AS platform_id
FROM secondary_dishes

SELECT row_no, dish_id, item_name, restaurant_id, category_id, category_name, @number(price) AS price
FROM primary_dishes

SELECT dish_id, item_name, restaurant_id, category_id, category_name, price, feed, row_no
FROM strip_float_suffix WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dish_id ORDER BY row_no) = 1

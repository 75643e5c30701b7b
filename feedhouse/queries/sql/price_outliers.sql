SELECT dish_id, dish_name, price, median(price) OVER same_name AS median_price, count(*) OVER same_name AS namesakes
FROM (SELECT *, @strip(lower(item_name)) AS dish_name FROM final_dishes)
WHERE price > 0 AND dish_name <> ''
WINDOW same_name AS (PARTITION BY dish_name)
QUALIFY price > 10 * median_price OR 10 * price < median_price

SELECT restaurant_id, dish_name, min(price) FILTER (feed = 'primary') AS primary_price,
       min(price) FILTER (feed = 'secondary') AS secondary_price,
       CASE WHEN primary_price < secondary_price THEN 'primary' WHEN primary_price > secondary_price THEN 'secondary'
            ELSE 'same' END AS cheaper
FROM (SELECT *, @strip(lower(item_name)) AS dish_name FROM final_dishes)
WHERE price > 0 AND dish_name <> '' GROUP BY 1, 2 HAVING count(DISTINCT feed) = 2

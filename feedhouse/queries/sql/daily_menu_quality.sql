SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS records,
       count(*) FILTER (@whole(restaurant_id) IS NULL) AS bad_restaurant_ids,
       count(*) FILTER (dish_id LIKE '%.0') AS float_dish_ids, count(*) FILTER (@number(price) IS NULL) AS bad_prices,
       count(*) FILTER (item_name IS NULL OR item_name = '') AS missing_names
FROM menu_entries GROUP BY 1, 2

WITH named AS (SELECT @strip(lower(item_name)) AS dish_name FROM menu_entries WHERE dish_name <> '')
SELECT dish_name, count(*) AS records FROM named GROUP BY 1 HAVING 200 * count(*) >= (SELECT count(*) FROM named)

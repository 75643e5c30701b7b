WITH targets AS (SELECT * FROM normalize_match_keys WHERE feed = 'primary'),
by_address AS (SELECT std_address, arg_min(restaurant_id, row_no) AS id FROM targets GROUP BY 1),
by_name AS (SELECT std_name, arg_min(restaurant_id, row_no) AS id FROM targets GROUP BY 1)
SELECT restaurant_id AS secondary_id, coalesce(a.id, n.id) AS primary_id,
       if(a.id IS NULL, 'name', 'address') AS matched_on, row_no
FROM normalize_match_keys LEFT JOIN by_address a USING (std_address) LEFT JOIN by_name n USING (std_name)
WHERE feed = 'secondary' AND restaurant_id IS NOT NULL AND coalesce(a.id, n.id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY a.id IS NULL, row_no) = 1

SELECT d.* REPLACE (coalesce('B_' || restaurant_number, primary_id, d.restaurant_id) AS restaurant_id)
FROM merge_dishes d
LEFT JOIN (SELECT 'primary' AS feed, * FROM split_numeric_keys) n ON n.feed = d.feed AND n.row_no = d.row_no
LEFT JOIN match_entities ON secondary_id = d.restaurant_id
WHERE d.feed = 'secondary' OR status = 'valid'

SELECT feed, restaurant_id, 'address' AS kind, std_address AS match_key FROM normalize_match_keys
UNION ALL SELECT feed, restaurant_id, 'name', std_name FROM normalize_match_keys

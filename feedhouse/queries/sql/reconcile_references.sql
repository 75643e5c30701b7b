SELECT child_table, feed, row_no, child_id, coalesce(primary_id, restaurant_id) AS restaurant_id,
       primary_id IS NOT NULL AS changed
FROM child_references LEFT JOIN match_entities ON secondary_id = restaurant_id

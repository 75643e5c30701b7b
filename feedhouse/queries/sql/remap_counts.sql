SELECT child_table, secondary_id, primary_id, count(*) AS rows_affected
FROM child_references JOIN match_entities ON secondary_id = restaurant_id GROUP BY ALL

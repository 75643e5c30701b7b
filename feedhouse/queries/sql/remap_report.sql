SELECT child_table,
       row_number() OVER (PARTITION BY child_table ORDER BY rows_affected DESC, secondary_id)::INT AS rank,
       secondary_id, primary_id, 1::BIGINT AS ids_replaced, rows_affected
FROM remap_counts QUALIFY rank <= 10
UNION ALL
SELECT child_table, 0, NULL, NULL, count(secondary_id), coalesce(sum(rows_affected), 0)::BIGINT
FROM (VALUES ('dish'), ('review')) AS t(child_table) LEFT JOIN remap_counts USING (child_table) GROUP BY 1

SELECT '$x' AS table_name, row_no, unnest(names) AS column_name, generate_subscripts(names, 1) AS position,
       unnest(cells) AS cell
FROM (SELECT list(column_name) AS names FROM (DESCRIBE SELECT * EXCLUDE (row_no, fetched_at) FROM $x))
LEFT JOIN (SELECT row_no, [*COLUMNS(* EXCLUDE (row_no, fetched_at))] AS cells FROM $x) ON true

WITH fetches AS (
    SELECT regexp_replace(prefix || dish_id, '\.0$', '') AS id, @number(price) AS amount, fetched_at, row_no
    FROM menu_entries
)
SELECT id AS dish_id, last(amount ORDER BY fetched_at, row_no) AS price, max(fetched_at) AS last_seen,
       first(amount ORDER BY fetched_at, row_no) AS first_price, min(fetched_at) AS first_seen
FROM fetches WHERE id IS NOT NULL AND amount IS NOT NULL GROUP BY 1

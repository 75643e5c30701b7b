WITH cells AS (
    @text_cells(primary_restaurants)
    UNION ALL @text_cells(primary_categories)
    UNION ALL @text_cells(primary_dishes)
    UNION ALL @text_cells(primary_reviews)
    UNION ALL @text_cells(primary_labels)
    UNION ALL @text_cells(secondary_restaurants)
    UNION ALL @text_cells(secondary_dishes)
    UNION ALL @text_cells(secondary_reviews)
    UNION ALL @text_cells(secondary_labels)
), kinds AS (
    SELECT *, @strip(cell) AS bare, try_cast(split_part(bare, '.', 1) AS BIGINT) AS whole,
           CASE WHEN row_no IS NULL THEN 'no record'
                WHEN bare IS NULL THEN 'missing'
                WHEN regexp_matches(bare, '^[+-]?0[0-9]') THEN 'text'
                WHEN regexp_full_match(bare, '[+-]?[0-9]+(\.0*)?') THEN
                    CASE WHEN whole IS NULL THEN 'text'
                         WHEN whole BETWEEN -9007199254740992 AND 9007199254740992 THEN 'integer' ELSE 'long' END
                WHEN lower(bare) IN ('true', 'false') THEN 'boolean'
                WHEN @number(cell) IS NOT NULL THEN 'decimal'
                ELSE 'text' END AS kind
    FROM cells
), counts AS (
    SELECT table_name, position, column_name,
           count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'boolean') AS booleans,
           count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'long') AS long_integers,
           count(*) FILTER (kind = 'decimal') AS decimals, count(*) FILTER (kind = 'text') AS texts,
           min(row_no) FILTER (kind = 'text') AS first_text, count(cell) AS filled
    FROM kinds GROUP BY 1, 2, 3
)
SELECT table_name, position::INTEGER AS position, column_name,
       CASE filled WHEN 0 THEN 'string' WHEN booleans THEN 'boolean' WHEN integers + long_integers THEN 'bigint'
                   WHEN integers + decimals THEN 'double' ELSE 'string' END AS data_type,
       missing, booleans, integers, long_integers, decimals, texts, first_text
FROM counts

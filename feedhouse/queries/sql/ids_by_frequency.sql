WITH counts AS (
    SELECT city_name, sum(n)::BIGINT AS listings,
           CASE city_name WHEN 'TP. HCM' THEN 1 WHEN 'Hà Nội' THEN 2 WHEN 'Unknown' THEN 0 END AS fixed
    FROM (SELECT city_name, 1 AS n FROM standardize_places UNION ALL VALUES ('TP. HCM', 0), ('Hà Nội', 0))
    WHERE city_name IS NOT NULL GROUP BY city_name
)
SELECT city_name,
       coalesce(fixed, 2 + row_number() OVER (PARTITION BY fixed ORDER BY listings DESC, city_name)) AS city_id,
       listings
FROM counts

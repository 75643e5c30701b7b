WITH seen AS (
    SELECT lower(district_name) AS district_name, count(*) AS listings
    FROM standardize_places WHERE district_name IS NOT NULL GROUP BY 1
)
SELECT district_name,
       coalesce(k.district_id, (SELECT coalesce(max(district_id), 0) FROM known_districts)
                               + row_number() OVER (PARTITION BY k.district_id ORDER BY district_name)) AS district_id,
       k.district_id IS NULL AS is_new, coalesce(listings, 0) AS listings
FROM seen FULL JOIN known_districts k USING (district_name)

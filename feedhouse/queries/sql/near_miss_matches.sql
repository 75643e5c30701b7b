-- DuckDB counts edits in bytes, which is the same for names that fold to ASCII.
WITH plain AS (
    SELECT *, replace(strip_accents(lower(restaurant_name)), 'đ', 'd') AS unmarked
    FROM final_restaurants r WHERE @usable_position(r)
), points AS (SELECT *, @squeeze(unmarked) AS folded FROM plain WHERE folded <> '')
SELECT s.restaurant_id AS secondary_id, p.restaurant_id AS primary_id,
       levenshtein(s.folded, p.folded)::INT AS name_edits,
       @metres_between(s; p) AS distance_m
FROM points s JOIN points p ON p.latitude BETWEEN s.latitude - 0.001 AND s.latitude + 0.001
WHERE s.feed = 'secondary' AND p.feed = 'primary' AND s.restaurant_id NOT IN (SELECT secondary_id FROM match_entities)
  AND distance_m <= 50 AND name_edits <= 2
QUALIFY row_number() OVER (PARTITION BY s.restaurant_id ORDER BY name_edits, round(distance_m, 3), p.restaurant_id) = 1

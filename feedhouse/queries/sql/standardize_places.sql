WITH domestic AS (
    SELECT row_no, @strip(city) AS c, @strip(lower(district_raw)) AS d
    FROM secondary_restaurants
    WHERE city IS NULL OR city NOT IN (SELECT raw_value FROM place_rules WHERE rule_kind = 'foreign_city')
), cities AS (
    SELECT row_no, d, CASE WHEN c IS NULL THEN 'Unknown' WHEN a.raw_value IS NULL THEN c ELSE a.new_value END AS c
    FROM domestic LEFT JOIN place_rules a ON a.rule_kind = 'city_alias' AND a.raw_value = c
), rests AS (
    SELECT *, replace(replace(d, 'tp.', ''), 'thành phố', '') AS town,
           replace(replace(d, 'h.', ''), 'huyện', '') AS rural, replace(replace(d, 'q.', ''), 'quận', '') AS urban
    FROM cities
)
SELECT row_no, nullif(c, '') AS city_name,
       nullif(CASE WHEN d IS NULL THEN 'Unknown'
                   WHEN a.raw_value IS NOT NULL THEN a.new_value
                   WHEN d LIKE 'quận %' OR d LIKE 'q. %' THEN d
                   WHEN regexp_full_match(d, '[0-9]+') AND c = 'TP. HCM' THEN 'quận ' || d
                   WHEN d LIKE 'tp.%' OR d LIKE 'thành phố%' THEN 'thành phố ' || @strip(town)
                   WHEN d LIKE 'h.%' OR d LIKE 'huyện%' THEN 'huyện ' || @strip(rural)
                   WHEN d LIKE 'q.%' OR d LIKE 'quận%' THEN 'quận ' || @strip(urban)
                   ELSE d END, '') AS district_name
FROM rests LEFT JOIN place_rules a ON a.rule_kind = 'district_alias' AND a.raw_value = d

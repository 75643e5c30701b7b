WITH counts AS (
    SELECT 'district' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM build_districts
    UNION ALL BY NAME SELECT 'restaurant' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM build_restaurants
    UNION ALL BY NAME SELECT 'dish' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM build_dishes
    UNION ALL BY NAME SELECT 'user' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM build_users
    UNION ALL BY NAME SELECT 'review' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM build_reviews
    UNION ALL BY NAME SELECT 'match_flag' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM flag_matches
    UNION ALL BY NAME
    SELECT 'platform_rating' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM build_platform_ratings
    UNION ALL BY NAME
    SELECT 'restaurant_mapping' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM match_entities
)
SELECT table_name, column_name, table_rows - filled AS null_count, table_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled)
WHERE filled < table_rows

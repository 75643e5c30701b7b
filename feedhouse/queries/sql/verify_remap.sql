WITH used AS (
    SELECT child_table, 'before' AS snapshot, restaurant_id FROM child_references
    UNION SELECT 'dish', 'after', restaurant_id FROM build_dishes
    UNION SELECT 'review', 'after', restaurant_id FROM build_reviews
    UNION VALUES ('dish', 'before', NULL), ('dish', 'after', NULL), ('review', 'before', NULL),
       ('review', 'after', NULL)
)
SELECT child_table, snapshot, count(*) FILTER (starts_with(restaurant_id, 'F_')) AS secondary_ids,
       count(secondary_id) AS leftover_ids, coalesce(array_to_string(min(secondary_id, 5), ','), '') AS examples
FROM used LEFT JOIN match_entities ON secondary_id = restaurant_id GROUP BY 1, 2

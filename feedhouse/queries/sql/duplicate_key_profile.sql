WITH records(table_name, id, content) AS (
    SELECT 'primary_restaurants', restaurant_id, @record_content() FROM primary_restaurants
    UNION ALL SELECT 'primary_categories', restaurant_id, @record_content() FROM primary_categories
    UNION ALL SELECT 'primary_dishes', dish_id, @record_content() FROM primary_dishes
    UNION ALL SELECT 'primary_reviews', rating_id, @record_content() FROM primary_reviews
    UNION ALL SELECT 'primary_labels', feedback_id, @record_content() FROM primary_labels
    UNION ALL SELECT 'secondary_restaurants', restaurant_id, @record_content() FROM secondary_restaurants
    UNION ALL SELECT 'secondary_dishes', dish_id, @record_content() FROM secondary_dishes
    UNION ALL SELECT 'secondary_reviews', rating_id, @record_content() FROM secondary_reviews
    UNION ALL SELECT 'secondary_labels', feedback_id, @record_content() FROM secondary_labels
), per_key AS (
    SELECT table_name, id, count(*) AS n, count(DISTINCT content) AS versions FROM records GROUP BY 1, 2
    UNION ALL
    SELECT unnest(['primary_restaurants', 'primary_categories', 'primary_dishes', 'primary_reviews', 'primary_labels',
                   'secondary_restaurants', 'secondary_dishes', 'secondary_reviews', 'secondary_labels']), NULL, 0, 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, (sum(n) FILTER (id IS NULL))::BIGINT AS null_keys,
       count(id) AS distinct_keys, count(id) FILTER (n > 1) AS repeated_keys,
       row_count - null_keys - distinct_keys AS surplus_rows, count(id) FILTER (versions > 1) AS conflicting_keys
FROM per_key GROUP BY 1

WITH fetches AS (
    SELECT prefix || restaurant_id AS id, fetched_at,
           {'restaurant_name': restaurant_name, 'address': address, 'restaurant_rating': @number(restaurant_rating),
            'review_count': @whole(review_count)} AS tracked
    FROM (SELECT 'B_' AS prefix, * FROM primary_restaurants
          UNION ALL BY NAME SELECT 'F_' AS prefix, * FROM secondary_restaurants)
    WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY row_no DESC) = 1
), starts AS (
    SELECT * FROM fetches QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT id AS restaurant_id, (row_number() OVER in_time)::INT AS version, tracked.*, fetched_at AS valid_from,
       lead(fetched_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at)

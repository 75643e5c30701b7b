WITH counts AS (
    SELECT food_type_name, count(*) AS restaurants FROM named_restaurants WHERE food_type_name IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY restaurants DESC, food_type_name)::INT AS rank, food_type_name, restaurants
FROM counts
WHERE food_type_name <> 'Unknown'
   OR coalesce(restaurants <= 5 * (SELECT max(restaurants) FROM counts WHERE food_type_name <> 'Unknown'), true)
QUALIFY rank <= 10

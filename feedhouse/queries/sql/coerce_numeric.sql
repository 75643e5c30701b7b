WITH cells(table_name, column_name, raw_value) AS (
    SELECT 'primary_restaurants', 'restaurant_rating', restaurant_rating FROM primary_restaurants
    UNION ALL SELECT 'primary_restaurants', 'review_count', review_count FROM primary_restaurants
    UNION ALL SELECT 'secondary_restaurants', 'restaurant_rating', restaurant_rating FROM secondary_restaurants
    UNION ALL SELECT 'secondary_restaurants', 'review_count', review_count FROM secondary_restaurants
    UNION ALL SELECT 'primary_dishes', 'price', price FROM primary_dishes
    UNION ALL SELECT 'secondary_dishes', 'price', price FROM secondary_dishes
    UNION ALL SELECT 'primary_reviews', 'rating', rating FROM primary_reviews
    UNION ALL SELECT 'secondary_reviews', 'rating', rating FROM secondary_reviews
)
SELECT table_name, column_name, raw_value, @number(raw_value) AS number, @whole(raw_value) AS whole_number,
       count(*) AS row_count
FROM cells WHERE raw_value IS NOT NULL GROUP BY 1, 2, 3

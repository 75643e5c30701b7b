SELECT 'best' AS side, row_number() OVER (ORDER BY round(mean_rating, 6) DESC, district_name)::INT AS rank,
       district_name, mean_rating
FROM district_ratings QUALIFY rank <= 10
UNION ALL
SELECT 'worst', row_number() OVER (ORDER BY round(mean_rating, 6), district_name)::INT AS rank, district_name,
       mean_rating
FROM district_ratings QUALIFY rank <= 10

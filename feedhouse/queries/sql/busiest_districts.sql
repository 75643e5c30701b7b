SELECT row_number() OVER (ORDER BY restaurants DESC, district_name)::INT AS rank, district_name, restaurants
FROM district_ratings QUALIFY rank <= 10

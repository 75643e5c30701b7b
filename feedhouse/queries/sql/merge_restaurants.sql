SELECT feed, row_no, restaurant_id, restaurant_name, latitude, longitude, address, restaurant_rating, review_count,
       city_id, district_id
FROM stacked_listings

SELECT feed, row_no, platform_id || '_' || restaurant_id AS unique_id, restaurant_id, platform_id, restaurant_rating
FROM stacked_listings

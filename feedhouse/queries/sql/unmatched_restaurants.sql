SELECT restaurant_id, restaurant_name, address, city_name, district_name, restaurant_rating
FROM named_restaurants ANTI JOIN match_entities ON secondary_id = restaurant_id WHERE feed = 'secondary'

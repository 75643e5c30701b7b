SELECT secondary_id, primary_id, matched_on, s.city_id = p.city_id AS same_city,
       CASE WHEN @usable_position(s) AND @usable_position(p) THEN @metres_between(s; p) END AS distance_m,
       NOT same_city OR coalesce(distance_m > 500, false) AS doubtful
FROM match_entities
JOIN final_restaurants s ON s.restaurant_id = secondary_id
JOIN final_restaurants p ON p.restaurant_id = primary_id

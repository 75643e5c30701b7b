SELECT own.restaurant_id,
       row_number() OVER (
           PARTITION BY own.restaurant_id ORDER BY round(@metres_between(own; other), 3), other.restaurant_id
       )::INTEGER AS rank,
       other.restaurant_id AS competitor_id, @metres_between(own; other) AS distance_m,
       other.restaurant_rating - own.restaurant_rating AS rating_gap
FROM final_restaurants own JOIN final_restaurants other USING (food_type_id)
WHERE food_type_id <> 1 AND own.restaurant_id <> other.restaurant_id
  AND @usable_position(own) AND @usable_position(other)
QUALIFY rank <= 5

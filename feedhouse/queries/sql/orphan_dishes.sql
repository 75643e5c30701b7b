SELECT restaurant_id, count(*) AS dishes,
       coalesce(restaurant_id IN (SELECT restaurant_id FROM raw_listings), false) AS was_listed
FROM unique_dishes ANTI JOIN final_dishes USING (dish_id) GROUP BY 1

WITH lost_restaurants AS (
    SELECT * FROM final_restaurants JOIN build_districts USING (district_id) WHERE district_name IS NULL
), restaurant_links(child_table, child_id, restaurant_id) AS (
    SELECT 'dish', dish_id, restaurant_id FROM final_dishes
    UNION ALL SELECT 'review', rating_id, restaurant_id FROM final_reviews
    UNION ALL SELECT 'platform_rating', unique_id::VARCHAR, restaurant_id FROM final_platform_ratings
), broken(child_table, child_id, parent_table, parent_id, cause) AS (
    SELECT 'restaurant', restaurant_id, 'district', district_id::VARCHAR, 'missing' FROM lost_restaurants
    UNION ALL SELECT child_table, child_id, 'restaurant', restaurant_id, 'missing'
              FROM restaurant_links ANTI JOIN final_restaurants USING (restaurant_id)
    UNION ALL SELECT child_table, child_id, 'restaurant', restaurant_id, 'quarantined'
              FROM restaurant_links SEMI JOIN lost_restaurants USING (restaurant_id)
    UNION ALL SELECT 'review', rating_id, 'user', user_id, 'missing'
              FROM final_reviews ANTI JOIN final_users USING (user_id)
)
SELECT * FROM broken
UNION ALL SELECT 'feedback_label', feedback_label_id::VARCHAR, 'review', rating_id, 'quarantined'
          FROM sequence_ids WHERE rating_id IN (SELECT child_id FROM broken WHERE child_table = 'review')

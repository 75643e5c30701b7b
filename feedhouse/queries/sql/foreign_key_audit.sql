WITH links(child_table, parent_table) AS (
    VALUES ('restaurant', 'city'), ('restaurant', 'district'), ('restaurant', 'food_type'), ('dish', 'restaurant'),
           ('user', 'platform'), ('review', 'restaurant'), ('review', 'user'), ('platform_rating', 'restaurant'),
           ('platform_rating', 'platform'), ('feedback_label', 'review')
), children(child_table, parent_table, id) AS (
    SELECT 'restaurant', 'city', city_id::VARCHAR FROM final_restaurants
    UNION ALL SELECT 'restaurant', 'district', district_id::VARCHAR FROM final_restaurants
    UNION ALL SELECT 'restaurant', 'food_type', food_type_id::VARCHAR FROM final_restaurants
    UNION ALL SELECT 'dish', 'restaurant', restaurant_id FROM final_dishes
    UNION ALL SELECT 'user', 'platform', platform_id::VARCHAR FROM final_users
    UNION ALL SELECT 'review', 'restaurant', restaurant_id FROM final_reviews
    UNION ALL SELECT 'review', 'user', user_id FROM final_reviews
    UNION ALL SELECT 'platform_rating', 'restaurant', restaurant_id FROM final_platform_ratings
    UNION ALL SELECT 'platform_rating', 'platform', platform_id::VARCHAR FROM final_platform_ratings
    UNION ALL SELECT 'feedback_label', 'review', rating_id FROM accepted_labels
), parents(parent_table, id) AS (
    SELECT 'city', city_id::VARCHAR FROM served_cities
    UNION ALL SELECT 'platform', unnest(['1', '2'])
    UNION ALL SELECT 'district', district_id::VARCHAR FROM build_districts WHERE district_name IS NOT NULL
    UNION ALL SELECT 'food_type', food_type_id::VARCHAR FROM final_food_types
    UNION ALL SELECT 'restaurant', restaurant_id FROM final_restaurants
    UNION ALL SELECT 'user', user_id FROM final_users
    UNION ALL SELECT 'review', rating_id FROM final_reviews
), orphans AS (SELECT * FROM children ANTI JOIN parents USING (parent_table, id)),
unused AS (SELECT *
           FROM links JOIN parents USING (parent_table) ANTI JOIN children USING (child_table, parent_table, id))
SELECT child_table, parent_table,
       (SELECT count(*) FROM children c WHERE c.child_table = l.child_table AND c.parent_table = l.parent_table)
           AS child_rows,
       (SELECT count(*) FROM orphans o WHERE o.child_table = l.child_table AND o.parent_table = l.parent_table)
           AS orphan_rows,
       (SELECT count(DISTINCT id)
        FROM orphans o WHERE o.child_table = l.child_table AND o.parent_table = l.parent_table)
           AS orphan_keys,
       (SELECT count(*) FROM unused u WHERE u.child_table = l.child_table AND u.parent_table = l.parent_table)
           AS unused_parents
FROM links l

SELECT user_id, 'missing' AS problem, count(*) AS reviews
FROM final_reviews ANTI JOIN final_users USING (user_id) GROUP BY 1
UNION ALL SELECT user_id, 'unused', 0 FROM final_users ANTI JOIN final_reviews USING (user_id)

WITH listed AS (
    SELECT 'initial' AS snapshot, * FROM build_users UNION ALL SELECT 'final', * FROM final_users
), used AS (
    SELECT 'initial' AS snapshot, user_id, true AS reviewed FROM build_reviews WHERE user_id IS NOT NULL
    UNION SELECT 'final', user_id, true FROM final_reviews
), both_sides AS (SELECT * FROM listed FULL JOIN used USING (snapshot, user_id))
SELECT snapshot, count(row_no) AS users, count(row_no) FILTER (user_name IS NULL) AS null_names,
       count(*) FILTER (user_name = '') AS empty_names, count(reviewed) AS review_users,
       count(reviewed) FILTER (row_no IS NULL) AS missing_users,
       count(row_no) FILTER (reviewed IS NULL) AS unused_users,
       null_names + empty_names + missing_users = 0 AS passed
FROM (VALUES ('initial'), ('final')) AS t(snapshot) LEFT JOIN both_sides USING (snapshot) GROUP BY snapshot

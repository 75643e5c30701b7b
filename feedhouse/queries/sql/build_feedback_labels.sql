WITH delivered AS (
    SELECT 'primary' AS feed, * REPLACE ('BR_' || rating_id AS rating_id) FROM primary_labels
    UNION ALL SELECT 'secondary', * REPLACE ('FR_' || rating_id AS rating_id) FROM secondary_labels
)
SELECT feed, row_no, @whole(feedback_id) AS feedback_label_id, category AS label, @number(re_rating) AS rating_label,
       rating_id, coalesce(rating_id IN (SELECT rating_id FROM final_reviews), false) AS accepted
FROM delivered

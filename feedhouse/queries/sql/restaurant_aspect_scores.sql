WITH scores AS (
    SELECT rating_id, label, arg_min(rating_label, row_no) AS score
    FROM accepted_labels WHERE label IS NOT NULL AND rating_label IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, label, count(*) AS reviews, avg(score) AS mean_score, count(*) FILTER (score <= 2) AS low_scores
FROM scores JOIN final_reviews USING (rating_id) SEMI JOIN final_restaurants USING (restaurant_id) GROUP BY 1, 2

WITH times AS (
    SELECT 'primary' AS feed, row_no, review_time AS delivered FROM primary_reviews
    UNION ALL SELECT 'secondary', row_no, review_time FROM secondary_reviews
)
SELECT feed, regexp_replace(delivered, '[0-9]+', '9', 'g') AS shape, count(*) AS records,
       count(@day_first(review_time)) AS dated, count(review_time) - dated AS undated,
       count(*) FILTER (review_time IS NULL) AS lost
FROM times JOIN merge_reviews USING (feed, row_no) GROUP BY 1, 2

SELECT feed, review_date, count(*) AS reviews, avg(rating) AS mean_rating
FROM (SELECT DISTINCT feed, rating_id, rating, @day_first(review_time) AS review_date FROM merge_reviews)
WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2

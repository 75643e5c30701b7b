WITH timed AS (
    SELECT *, review_time AS t, TIMESTAMP '2025-05-01 00:10:00' AS as_of,
           try_cast(regexp_extract(review_time, '[0-9]+') AS DOUBLE) AS n,
           CASE WHEN contains(review_time, 'phút trước') THEN 1
                WHEN contains(review_time, 'giờ trước') THEN 60
                WHEN contains(review_time, 'ngày trước') THEN 1440
                WHEN contains(review_time, 'tuần trước') THEN 7 * 1440
                WHEN contains(review_time, 'tháng trước') THEN 30 * 1440 END AS unit
    FROM primary_reviews
)
SELECT row_no, rating_id, restaurant_id, 'BU_' || user_id AS user_id, user_name, platform_id,
       @number(rating) AS rating, review_text,
       CASE WHEN contains(t, ':') AND contains(t, '/') AND contains(t, ' ') THEN nullif(string_split(t, ' ')[2], '')
            WHEN unit IS NULL THEN @general_date(t)
            WHEN n * unit <= date_diff('minute', TIMESTAMP '1000-01-01', as_of)
            THEN strftime(as_of - to_minutes((n * unit)::BIGINT), '%d/%m/%Y') END AS review_time
FROM timed

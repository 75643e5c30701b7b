WITH plain AS (
    SELECT feed, row_no, restaurant_id, @strip(lower(restaurant_name)) AS std_name, @squeeze(lower(address)) AS a
    FROM served_listings
),
step1 AS (SELECT * REPLACE (@expand(a; q\.(); quận) AS a) FROM plain),
step2 AS (SELECT * REPLACE (@expand(a; p\.(); phường) AS a) FROM step1),
step3 AS (SELECT * REPLACE (@expand(a; d\.(); đường) AS a) FROM step2),
step4 AS (SELECT * REPLACE (@expand(a; cmtt($|[^\pL\pN_]); cách mạng tháng tám) AS a) FROM step3),
step5 AS (SELECT * REPLACE (@expand(a; lvt($|[^\pL\pN_]); lê văn thiêm) AS a) FROM step4)
SELECT * EXCLUDE (a), @expand(a; lvd($|[^\pL\pN_]); lê văn duyệt) AS std_address FROM step5

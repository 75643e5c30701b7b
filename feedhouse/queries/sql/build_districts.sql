SELECT row_number() OVER (ORDER BY district_name DESC NULLS LAST) AS district_id, district_name
FROM (SELECT DISTINCT district_name FROM served_listings)

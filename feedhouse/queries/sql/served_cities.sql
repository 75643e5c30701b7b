SELECT city_id::BIGINT AS city_id, city_name FROM (VALUES (1, 'TP. HCM'), (2, 'Hà Nội')) AS v(city_id, city_name)

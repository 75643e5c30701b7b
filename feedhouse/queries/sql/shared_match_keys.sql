SELECT kind, match_key, count(*) FILTER (feed = 'primary') AS primary_rows,
       count(*) FILTER (feed = 'secondary') AS secondary_rows
FROM listing_keys WHERE match_key IS NOT NULL GROUP BY 1, 2 HAVING primary_rows > 0 AND secondary_rows > 0

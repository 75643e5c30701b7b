SELECT *, CASE WHEN (feed, row_no) IN (SELECT feed, row_no FROM final_restaurants) THEN 'published'
               WHEN (feed, row_no) IN (SELECT feed, row_no FROM build_restaurants WHERE COLUMNS(*) IS NOT NULL)
               THEN 'repeated'
               WHEN (feed, row_no) IN (SELECT feed, row_no FROM served_listings) THEN 'incomplete'
               WHEN (feed, row_no) IN (SELECT feed, row_no FROM stacked_listings) THEN 'outside_served_cities'
               ELSE 'dropped_in_cleaning' END AS outcome
FROM raw_listings

WITH RECURSIVE named AS (SELECT DISTINCT restaurant_id, kind, match_key
                         FROM listing_keys WHERE restaurant_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.restaurant_id AS here, b.restaurant_id AS there
    FROM named a JOIN named b USING (kind, match_key) WHERE match_key <> ''
), reach(restaurant_id, other) AS (
    SELECT restaurant_id, restaurant_id FROM named
    UNION SELECT restaurant_id, there FROM reach JOIN links ON here = other
)
SELECT restaurant_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY 1

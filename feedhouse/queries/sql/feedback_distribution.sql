SELECT label, count(*) AS pairs FROM accepted_labels WHERE label IS NOT NULL GROUP BY 1

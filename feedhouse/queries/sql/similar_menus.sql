WITH items AS (
    SELECT DISTINCT feed, prefix || @whole(restaurant_id) AS id, @strip(lower(item_name)) AS name FROM menu_entries
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM items WHERE id IS NOT NULL AND name <> '' QUALIFY size >= 5
)
SELECT p.id AS primary_id, s.id AS secondary_id, count(*) AS shared_dishes,
       count(*) / (p.size + s.size - count(*)) AS similarity
FROM sized p JOIN sized s USING (name) WHERE p.feed = 'primary' AND s.feed = 'secondary'
GROUP BY p.id, s.id, p.size, s.size HAVING similarity >= 0.5

-- Descriptions differing only in capitalisation.
SELECT lower(description) AS description_lower, count(DISTINCT description) AS variants, count(*) AS items
FROM items WHERE description IS NOT NULL GROUP BY 1 HAVING count(DISTINCT description) > 1

-- Fraction of brand rows with no category code.
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE category_code IS NULL) / count(*) END AS pct FROM brands

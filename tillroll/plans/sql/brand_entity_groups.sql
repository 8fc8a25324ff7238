-- Brand ids linked by shared barcode or trimmed lower-cased name, transitively.
WITH RECURSIVE nodes AS (SELECT DISTINCT brand_id FROM brands WHERE brand_id IS NOT NULL),
keyed AS (
    SELECT DISTINCT brand_id, 'b:' || barcode AS k FROM brands WHERE brand_id IS NOT NULL AND barcode IS NOT NULL
    UNION
    SELECT DISTINCT brand_id, 'n:' || lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) FROM brands
    WHERE brand_id IS NOT NULL AND name IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.brand_id AS a, b.brand_id AS b FROM keyed a JOIN keyed b ON a.k = b.k
    UNION SELECT brand_id, brand_id FROM nodes
),
reach(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
)
SELECT a AS brand_id, min(b) AS entity_id, count(DISTINCT b) AS entity_size FROM reach GROUP BY a

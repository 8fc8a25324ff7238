-- Pairs of brands on at least five receipts together, with their lift.
WITH named AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
),
held AS (SELECT DISTINCT i.receipt_id, n.name FROM items i JOIN named n ON i.barcode = n.barcode WHERE n.name IS NOT NULL),
single AS (SELECT name, count(*) AS c FROM held GROUP BY name),
pairs AS (
    SELECT a.name AS brand_a, b.name AS brand_b, count(*) AS receipts_both
    FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.name < b.name
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT brand_a, brand_b, receipts_both, x.c AS receipts_a, y.c AS receipts_b,
    receipts_both * (SELECT count(DISTINCT receipt_id) FROM held)::DOUBLE / (x.c::DOUBLE * y.c) AS lift
FROM pairs JOIN single x ON x.name = brand_a JOIN single y ON y.name = brand_b

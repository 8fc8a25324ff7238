-- Top 5 brand names by distinct receipts in the latest month.
WITH m AS (SELECT CAST(date_trunc('month', max(date_scanned)) AS DATE) AS m FROM receipts),
cb AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
),
mi AS (
    SELECT i.receipt_id, i.barcode FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id, m
    WHERE r.date_scanned >= m.m AND r.date_scanned < CAST(m.m + INTERVAL 1 MONTH AS DATE)
)
SELECT cb.name AS brand_name, count(DISTINCT mi.receipt_id) AS receipts_scanned, count(DISTINCT mi.barcode) AS barcodes
FROM mi JOIN cb ON mi.barcode = cb.barcode
WHERE cb.name IS NOT NULL
GROUP BY cb.name
ORDER BY receipts_scanned DESC, brand_name ASC
LIMIT 5

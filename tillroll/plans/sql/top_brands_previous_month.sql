-- Top 7 barcodes for the month before the latest, first day of the latest month included.
WITH m AS (SELECT CAST(date_trunc('month', max(date_scanned)) AS DATE) AS m FROM receipts),
month_items AS (
    SELECT i.receipt_id, i.barcode, i.description
    FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id, m
    WHERE r.date_scanned >= CAST(m.m - INTERVAL 1 MONTH AS DATE) AND r.date_scanned <= m.m
)
SELECT mi.barcode, max(mi.description) AS description, max(b.name) AS brand_name, max(b.category) AS category,
    count(DISTINCT mi.receipt_id) AS receipts_scanned
FROM month_items mi LEFT JOIN brands b ON mi.barcode = b.barcode
GROUP BY mi.barcode
ORDER BY receipts_scanned DESC NULLS LAST, mi.barcode ASC NULLS LAST
LIMIT 7

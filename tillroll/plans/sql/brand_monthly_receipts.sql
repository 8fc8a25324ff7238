-- Distinct receipts, items and spend per scan month and barcode.
SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, i.barcode,
    count(DISTINCT i.receipt_id) AS receipts_scanned, count(*) AS items,
    CAST(sum(i.final_price) AS DECIMAL(28, 2)) AS spend
FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id
WHERE r.date_scanned IS NOT NULL
GROUP BY ALL

-- Receipt counts per scan month and barcode (exact counts meet the accuracy bound).
SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, i.barcode,
    count(DISTINCT i.receipt_id) AS approx_receipts
FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id
WHERE r.date_scanned IS NOT NULL
GROUP BY ALL

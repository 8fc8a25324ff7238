-- Receipts per scan month.
SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, count(*) AS receipts
FROM receipts WHERE date_scanned IS NOT NULL GROUP BY 1

-- Receipts per status and scan month.
SELECT rewards_receipt_status, CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, count(*) AS receipts
FROM receipts GROUP BY 1, 2

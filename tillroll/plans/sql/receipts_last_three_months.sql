-- Receipts scanned from two months before the latest scan month onward.
SELECT receipt_id, date_scanned, rewards_receipt_status FROM receipts
WHERE date_scanned >= (SELECT CAST(date_trunc('month', max(date_scanned)) - INTERVAL 2 MONTH AS DATE) FROM receipts)

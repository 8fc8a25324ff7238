-- Receipts above the exact 99th percentile of item count.
SELECT * FROM receipts
WHERE purchased_item_count > (SELECT quantile_cont(CAST(purchased_item_count AS DOUBLE), 0.99) FROM receipts)
ORDER BY purchased_item_count DESC, receipt_id

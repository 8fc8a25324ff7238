-- Receipts above the exact 99th percentile of total spent.
SELECT * FROM receipts
WHERE total_spent > (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.99) FROM receipts)
ORDER BY total_spent DESC, receipt_id

-- Items and spend per status in the latest scan month.
SELECT r.rewards_receipt_status, count(*) AS items, CAST(sum(i.final_price) AS DECIMAL(28, 2)) AS spend
FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id
WHERE date_trunc('month', r.date_scanned) = (SELECT date_trunc('month', max(date_scanned)) FROM receipts)
GROUP BY 1

-- Receipts whose total is more than twice the summed final prices.
WITH s AS (SELECT receipt_id, CAST(sum(final_price) AS DECIMAL(28, 2)) AS item_total FROM items GROUP BY receipt_id)
SELECT r.receipt_id, r.total_spent, s.item_total,
       CASE WHEN s.item_total > 0 THEN CAST(r.total_spent AS DOUBLE) / CAST(s.item_total AS DOUBLE) END AS ratio
FROM receipts r JOIN s ON r.receipt_id = s.receipt_id
WHERE r.total_spent > 0 AND r.total_spent > 2 * s.item_total

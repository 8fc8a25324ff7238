-- Receipts whose item count differs from the summed quantities.
WITH s AS (SELECT receipt_id, CAST(sum(quantity_purchased) AS BIGINT) AS total_counts FROM items GROUP BY receipt_id)
SELECT r.receipt_id, r.purchased_item_count, s.total_counts FROM receipts r JOIN s ON r.receipt_id = s.receipt_id
WHERE r.purchased_item_count IS NOT NULL AND s.total_counts IS NOT NULL AND r.purchased_item_count <> s.total_counts

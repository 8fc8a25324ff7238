-- Receipts whose total differs from the summed final prices.
WITH s AS (SELECT receipt_id, CAST(sum(final_price) AS DECIMAL(28, 2)) AS all_spent FROM items GROUP BY receipt_id)
SELECT r.receipt_id, r.total_spent, s.all_spent FROM receipts r JOIN s ON r.receipt_id = s.receipt_id
WHERE r.total_spent IS NOT NULL AND s.all_spent IS NOT NULL AND r.total_spent <> s.all_spent

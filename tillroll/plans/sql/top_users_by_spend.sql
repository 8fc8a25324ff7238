-- The 20 users with the largest finished spend.
WITH s AS (
    SELECT user_id, CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_spend, count(*) AS receipts
    FROM receipts WHERE rewards_receipt_status = 'FINISHED' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, user_id) AS INTEGER) AS rank, user_id, total_spend, receipts
FROM s WHERE total_spend IS NOT NULL
ORDER BY total_spend DESC, user_id LIMIT 20

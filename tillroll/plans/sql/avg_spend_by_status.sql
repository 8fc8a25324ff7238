-- Exact mean spend rounded half away from zero, for finished and rejected receipts.
WITH s AS (
    SELECT rewards_receipt_status, CAST(sum(total_spent) * 100 AS HUGEINT) AS cents, count(total_spent) AS n
    FROM receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY 1
)
SELECT rewards_receipt_status,
    CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS DECIMAL(18, 2)) END AS average_spend
FROM s

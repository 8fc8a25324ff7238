-- The heaviest user's share of receipts per scan month.
WITH pu AS (
    SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, user_id, count(*) AS user_receipts
    FROM receipts WHERE date_scanned IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scan_month ORDER BY user_receipts DESC, user_id) AS rk,
        sum(user_receipts) OVER (PARTITION BY scan_month) AS receipts
    FROM pu
)
SELECT scan_month, CAST(receipts AS BIGINT) AS receipts, user_id AS top_user_id, user_receipts AS top_user_receipts,
    CAST(user_receipts AS DOUBLE) / receipts AS top_user_share
FROM ranked WHERE rk = 1

-- Receipts, spend and items per scan month and status.
WITH s AS (
    SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, rewards_receipt_status,
        count(*) AS receipts, CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_spend,
        CAST(sum(total_spent) * 100 AS HUGEINT) AS cents, count(total_spent) AS n,
        CAST(sum(purchased_item_count) AS BIGINT) AS items
    FROM receipts WHERE date_scanned IS NOT NULL GROUP BY 1, 2
)
SELECT scan_month, rewards_receipt_status, receipts, total_spend,
    CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS DECIMAL(18, 2)) END AS average_spend,
    items
FROM s

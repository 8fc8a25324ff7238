-- Days from scan to finish per status.
WITH d AS (
    SELECT rewards_receipt_status, CAST(finished_date - date_scanned AS BIGINT) AS days
    FROM receipts WHERE date_scanned IS NOT NULL AND finished_date IS NOT NULL
)
SELECT rewards_receipt_status, count(*) AS receipts, avg(CAST(days AS DOUBLE)) AS mean_days,
    quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days, quantile_cont(CAST(days AS DOUBLE), 0.9) AS p90_days,
    CAST(max(days) AS INTEGER) AS max_days
FROM d GROUP BY 1

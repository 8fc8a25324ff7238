-- Exact median and 99th percentile of spend per status.
SELECT rewards_receipt_status, quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS median_spend,
    quantile_cont(CAST(total_spent AS DOUBLE), 0.99) AS p99_spend
FROM receipts GROUP BY 1

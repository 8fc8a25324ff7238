-- Total spend per status.
SELECT rewards_receipt_status, CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_spend FROM receipts GROUP BY 1

-- Receipt completeness counts.
SELECT count(*) AS total_rows, count(DISTINCT receipt_id) AS num_receipts,
    count(*) FILTER (WHERE purchased_item_count IS NULL AND rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING')) AS missing_count,
    count(*) FILTER (WHERE rewards_receipt_status IS NULL) AS missing_status,
    count(*) FILTER (WHERE total_spent IS NULL AND rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING')) AS missing_total_spent
FROM receipts

-- Summed purchased item counts for finished and rejected receipts.
SELECT rewards_receipt_status, CAST(sum(purchased_item_count) AS BIGINT) AS total_num_purchased_items
FROM receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY 1

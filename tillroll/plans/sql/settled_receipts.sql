-- Receipts with status neither SUBMITTED nor PENDING.
SELECT receipt_id, rewards_receipt_status FROM receipts WHERE rewards_receipt_status NOT IN ('SUBMITTED', 'PENDING')

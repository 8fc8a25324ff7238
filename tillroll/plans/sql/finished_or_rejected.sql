-- Receipts with status FINISHED or REJECTED.
SELECT receipt_id, rewards_receipt_status FROM receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED')

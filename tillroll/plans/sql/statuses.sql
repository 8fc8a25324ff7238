-- Distinct receipt statuses.
SELECT DISTINCT rewards_receipt_status FROM receipts

-- Receipts with picked and renamed columns.
SELECT receipt_id AS receipt, user_id AS "user", date_scanned AS scanned, total_spent AS spend, purchased_item_count AS item_count
FROM receipts

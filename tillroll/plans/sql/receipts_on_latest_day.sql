-- Receipts scanned on the latest scan date.
SELECT receipt_id, date_scanned FROM receipts WHERE date_scanned = (SELECT max(date_scanned) FROM receipts)

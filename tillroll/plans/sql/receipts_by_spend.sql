-- Receipts with a total, largest first.
SELECT receipt_id, total_spent FROM receipts WHERE total_spent IS NOT NULL ORDER BY total_spent DESC, receipt_id

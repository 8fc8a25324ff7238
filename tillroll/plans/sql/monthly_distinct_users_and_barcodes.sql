-- Distinct users and barcodes per scan month.
SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, count(DISTINCT r.user_id) AS users,
    count(DISTINCT i.barcode) AS barcodes
FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id WHERE r.date_scanned IS NOT NULL GROUP BY 1

-- Finished and rejected receipts per scan month.
SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month,
    count(*) FILTER (WHERE rewards_receipt_status = 'FINISHED') AS finished,
    count(*) FILTER (WHERE rewards_receipt_status = 'REJECTED') AS rejected
FROM receipts WHERE date_scanned IS NOT NULL GROUP BY 1

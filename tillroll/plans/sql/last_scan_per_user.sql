-- Latest scan and greatest status per receipt user.
SELECT user_id, max(date_scanned) AS last_scan, max(rewards_receipt_status) AS max_status
FROM receipts WHERE user_id IS NOT NULL GROUP BY 1

-- Per receipt user id: receipts, spend, items, scan span, known or not.
SELECT r.user_id, count(*) AS receipts, count(*) FILTER (WHERE rewards_receipt_status = 'FINISHED') AS finished_receipts,
    CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_spend, CAST(sum(purchased_item_count) AS BIGINT) AS items,
    min(date_scanned) AS first_scan, max(date_scanned) AS last_scan,
    r.user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS known_user
FROM receipts r WHERE r.user_id IS NOT NULL GROUP BY r.user_id

-- Finished receipts without awarded points or without a known user.
WITH f AS (
    SELECT *, points_earned IS NULL OR points_awarded_date IS NULL AS not_awarded,
        user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS unknown_user
    FROM receipts WHERE rewards_receipt_status = 'FINISHED'
),
u AS (
    SELECT receipt_id, count(*) AS n FROM items
    WHERE barcode IS NULL OR barcode NOT IN (SELECT barcode FROM brands WHERE barcode IS NOT NULL) GROUP BY receipt_id
)
SELECT f.receipt_id, user_id, date_scanned, total_spent, not_awarded, unknown_user, coalesce(u.n, 0) AS unrecognised_items
FROM f LEFT JOIN u ON f.receipt_id = u.receipt_id WHERE not_awarded OR unknown_user

-- Receipts of users created within six months of the newest account, one row per matching user row.
WITH cu AS (
    SELECT user_id FROM users
    WHERE created_date >= (SELECT max(created_date) FROM users) - INTERVAL 6 MONTH
)
SELECT r.receipt_id, r.user_id FROM receipts r JOIN cu ON r.user_id = cu.user_id

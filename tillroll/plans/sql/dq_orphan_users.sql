-- Receipt user ids absent from users; a NULL id gives one NULL row.
SELECT DISTINCT r.user_id FROM receipts r
WHERE r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)

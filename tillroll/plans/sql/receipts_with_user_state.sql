-- Receipts of known users with the deduplicated user's state.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT r.user_id, r.receipt_id, du.state FROM receipts r JOIN du ON r.user_id = du.user_id

-- Receipts scanned before their user's account was created.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1 AND created_date IS NOT NULL
)
SELECT r.receipt_id, r.user_id, r.date_scanned, du.created_date AS user_created_date,
    CAST(CAST(du.created_date AS DATE) - r.date_scanned AS INTEGER) AS days_before
FROM receipts r JOIN du ON r.user_id = du.user_id
WHERE r.date_scanned < CAST(du.created_date AS DATE)

-- Deduplicated users with at least one receipt.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT user_id, state FROM du WHERE user_id IN (SELECT user_id FROM receipts WHERE user_id IS NOT NULL)

-- One row per user: latest login, then the other columns, NULL last.
SELECT user_id, active, created_date, last_login, role, sign_up_source, state FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
        sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
    FROM users WHERE user_id IS NOT NULL
) WHERE rn = 1

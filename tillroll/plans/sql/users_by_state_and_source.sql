-- Deduplicated users per state and sign-up source, with their receipts and spend.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1
),
pu AS (SELECT user_id, count(*) AS n, sum(total_spent) AS spend FROM receipts WHERE user_id IS NOT NULL GROUP BY 1)
SELECT du.state, du.sign_up_source, count(*) AS users, count(*) FILTER (WHERE du.active) AS active_users,
    CAST(coalesce(sum(pu.n), 0) AS BIGINT) AS receipts, CAST(sum(pu.spend) AS DECIMAL(28, 2)) AS spend
FROM du LEFT JOIN pu ON du.user_id = pu.user_id
GROUP BY 1, 2

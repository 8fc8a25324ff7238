-- Exact mean receipt spend per user state, rounded half away from zero.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1
),
s AS (
    SELECT du.state, CAST(sum(r.total_spent) * 100 AS HUGEINT) AS cents, count(r.total_spent) AS n
    FROM receipts r JOIN du ON r.user_id = du.user_id GROUP BY 1
)
SELECT state, CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS DECIMAL(18, 2)) END AS average_spend
FROM s

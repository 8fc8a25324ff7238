-- Active users, receipts and spend per sign-up month and scan month.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1 AND created_date IS NOT NULL
),
j AS (
    SELECT CAST(date_trunc('month', du.created_date) AS DATE) AS cohort_month,
        CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, r.user_id, r.total_spent
    FROM receipts r JOIN du ON r.user_id = du.user_id
    WHERE r.date_scanned IS NOT NULL
)
SELECT cohort_month, scan_month,
    CAST((year(scan_month) - year(cohort_month)) * 12 + month(scan_month) - month(cohort_month) AS INTEGER) AS months_since_signup,
    count(DISTINCT user_id) AS active_users, count(*) AS receipts, CAST(sum(total_spent) AS DECIMAL(28, 2)) AS total_spend
FROM j GROUP BY cohort_month, scan_month

-- Points awarded per user and month, with the running balance.
WITH m AS (
    SELECT user_id, CAST(date_trunc('month', points_awarded_date) AS DATE) AS month, count(*) AS receipts, sum(points_earned) AS points
    FROM receipts WHERE user_id IS NOT NULL AND points_earned IS NOT NULL AND points_awarded_date IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, month, receipts, points, sum(points) OVER (PARTITION BY user_id ORDER BY month) AS balance FROM m

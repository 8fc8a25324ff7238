-- Bonus and earned points per bonus reason for finished receipts.
SELECT bonus_points_reason, count(*) AS receipts, CAST(sum(bonus_points_earned) AS BIGINT) AS bonus_points,
    CAST(sum(points_earned) AS DECIMAL(28, 2)) AS points_earned
FROM receipts WHERE rewards_receipt_status = 'FINISHED' GROUP BY 1

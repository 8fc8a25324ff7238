-- Receipts per spend band.
SELECT CASE WHEN total_spent >= 100 THEN 'high' WHEN total_spent >= 20 THEN 'medium'
            WHEN total_spent IS NOT NULL THEN 'low' ELSE 'unknown' END AS band, count(*) AS receipts
FROM receipts GROUP BY 1

-- Users with more than five receipts.
SELECT user_id, count(*) AS receipts FROM receipts WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 5

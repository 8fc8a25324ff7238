-- The barcode group with the largest cohort spend, fan-out included.
WITH cu AS (
    SELECT user_id FROM users
    WHERE created_date >= (SELECT max(created_date) FROM users) - INTERVAL 6 MONTH
),
cr AS (SELECT r.receipt_id FROM receipts r JOIN cu ON r.user_id = cu.user_id),
ci AS (SELECT i.* FROM items i JOIN cr ON i.receipt_id = cr.receipt_id),
g AS (
    SELECT ci.barcode, max(b.brand_id) AS brand_id, max(b.name) AS brand_name, max(ci.description) AS description,
        CAST(sum(ci.final_price) AS DECIMAL(28, 2)) AS total_spend
    FROM ci LEFT JOIN brands b ON ci.barcode = b.barcode
    GROUP BY ci.barcode
)
SELECT brand_id, brand_name, description, total_spend FROM g
ORDER BY total_spend DESC NULLS LAST, barcode ASC NULLS LAST LIMIT 1

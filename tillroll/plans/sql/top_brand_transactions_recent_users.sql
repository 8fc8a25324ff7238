-- Top 5 barcode groups by distinct cohort receipts.
WITH cu AS (
    SELECT user_id FROM users
    WHERE created_date >= (SELECT max(created_date) FROM users) - INTERVAL 6 MONTH
),
cr AS (SELECT r.receipt_id FROM receipts r JOIN cu ON r.user_id = cu.user_id),
ci AS (SELECT i.* FROM items i JOIN cr ON i.receipt_id = cr.receipt_id),
g AS (
    SELECT ci.barcode, max(b.brand_id) AS brand_id, max(b.name) AS name, max(b.category) AS category,
        max(ci.description) AS description, count(DISTINCT ci.receipt_id) AS transaction_count
    FROM ci LEFT JOIN brands b ON ci.barcode = b.barcode
    GROUP BY ci.barcode
)
SELECT brand_id, name, category, description, transaction_count FROM g
ORDER BY transaction_count DESC NULLS LAST, barcode ASC NULLS LAST LIMIT 5

-- Top 5 barcodes by cohort spend, each receipt once and one brand row per barcode.
WITH cu AS (
    SELECT DISTINCT user_id FROM users
    WHERE created_date >= (SELECT max(created_date) FROM users) - INTERVAL 6 MONTH
),
cr AS (SELECT r.receipt_id FROM receipts r WHERE r.user_id IN (SELECT user_id FROM cu)),
cb AS (
    SELECT barcode, brand_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
),
g AS (
    SELECT i.barcode, CAST(sum(i.final_price) AS DECIMAL(28, 2)) AS total_spend
    FROM items i WHERE i.receipt_id IN (SELECT receipt_id FROM cr) AND i.barcode IS NOT NULL
    GROUP BY i.barcode
)
SELECT g.barcode, cb.brand_id, cb.name AS brand_name, g.total_spend
FROM g LEFT JOIN cb ON g.barcode = cb.barcode
ORDER BY g.total_spend DESC NULLS LAST, g.barcode ASC NULLS LAST LIMIT 5

-- Items, receipts, brands and spend per consolidated brand category.
WITH cb AS (
    SELECT barcode, brand_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
)
SELECT cb.category, count(*) AS items, count(DISTINCT i.receipt_id) AS receipts, count(DISTINCT cb.brand_id) AS brands,
    CAST(sum(i.final_price) AS DECIMAL(28, 2)) AS spend
FROM items i JOIN cb ON i.barcode = cb.barcode
GROUP BY cb.category

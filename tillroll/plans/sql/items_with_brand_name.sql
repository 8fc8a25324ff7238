-- Items with their consolidated brand name.
WITH cb AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
)
SELECT i.barcode, i.receipt_id, i.item_index, cb.name AS brand_name FROM items i LEFT JOIN cb ON i.barcode = cb.barcode

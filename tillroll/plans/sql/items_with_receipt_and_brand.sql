-- Items with their receipt header and consolidated brand name.
WITH cb AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
)
SELECT i.receipt_id, i.item_index, r.date_scanned, r.rewards_receipt_status, i.barcode, cb.name AS brand_name
FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id LEFT JOIN cb ON i.barcode = cb.barcode

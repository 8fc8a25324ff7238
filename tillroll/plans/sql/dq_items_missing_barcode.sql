-- Items without barcode.
SELECT count(*) FILTER (WHERE barcode IS NULL) AS missing_barcode, count(*) AS total_items FROM items

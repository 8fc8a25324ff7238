-- Items on stand-in barcodes or described as not found.
SELECT barcode, count(*) AS item_count, count(DISTINCT receipt_id) AS receipt_count FROM items
WHERE barcode IN ('4011', '1234') OR lower(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 'item not found'
GROUP BY barcode

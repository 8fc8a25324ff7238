-- Items with a description but no barcode.
SELECT receipt_id, item_index, description FROM items WHERE barcode IS NULL AND description IS NOT NULL

-- Rows and non-null key values per typed table.
SELECT 'users' AS table_name, count(*) AS rows, count(user_id) AS keyed FROM users
UNION ALL SELECT 'brands', count(*), count(barcode) FROM brands
UNION ALL SELECT 'receipts', count(*), count(receipt_id) FROM receipts
UNION ALL SELECT 'receipt_items', count(*), count(barcode) FROM items

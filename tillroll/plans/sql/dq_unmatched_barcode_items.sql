-- Items whose non-null barcode matches no brand.
SELECT * FROM items i
WHERE i.barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands b WHERE b.barcode = i.barcode)

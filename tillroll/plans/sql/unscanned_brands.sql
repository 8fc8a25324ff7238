-- Brand rows whose barcode no current item carries.
SELECT brand_id, barcode, name FROM brands b
WHERE barcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM items i WHERE i.barcode = b.barcode)

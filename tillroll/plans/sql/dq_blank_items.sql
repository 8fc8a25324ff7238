-- Items with no barcode, description or prices.
SELECT * FROM items WHERE barcode IS NULL AND description IS NULL AND final_price IS NULL AND item_price IS NULL

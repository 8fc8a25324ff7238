-- Items with a negative final or item price.
SELECT receipt_id, item_index, barcode, description, final_price, item_price FROM items
WHERE final_price < 0 OR item_price < 0

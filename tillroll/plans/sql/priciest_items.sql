-- The ten highest-priced items.
SELECT receipt_id, item_index, final_price FROM items WHERE final_price IS NOT NULL
ORDER BY final_price DESC, receipt_id, item_index LIMIT 10

-- Items of each current receipt with their position.
SELECT receipt_id, item_index, barcode, final_price FROM items

-- Items whose final price is below their item price.
SELECT receipt_id, item_index, item_price, final_price FROM items WHERE final_price < item_price

-- Items above the exact 99th percentile of final price.
SELECT receipt_id, item_index, final_price FROM items
WHERE final_price > (SELECT quantile_cont(CAST(final_price AS DOUBLE), 0.99) FROM items)

-- Items whose user-flagged price differs from the final price.
SELECT receipt_id, item_index, barcode, final_price, user_flagged_price,
    CAST(user_flagged_price - final_price AS DECIMAL(19, 2)) AS difference
FROM items WHERE user_flagged_price IS NOT NULL AND final_price IS NOT NULL AND user_flagged_price <> final_price

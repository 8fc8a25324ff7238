-- Header total minus item sum, and item quantities over the header count.
WITH s AS (SELECT receipt_id, sum(final_price) AS line_total, sum(quantity_purchased) AS qty FROM items GROUP BY 1)
SELECT r.receipt_id, r.total_spent - s.line_total AS spend_gap,
    CASE WHEN r.purchased_item_count <> 0 THEN CAST(s.qty AS DOUBLE) / r.purchased_item_count END AS count_ratio
FROM receipts r JOIN s ON r.receipt_id = s.receipt_id

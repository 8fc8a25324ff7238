-- Outlier receipts labelled by count, spend or both.
WITH t AS (
    SELECT quantile_cont(CAST(purchased_item_count AS DOUBLE), 0.99) AS pc, quantile_cont(CAST(total_spent AS DOUBLE), 0.99) AS ps
    FROM receipts
),
f AS (
    SELECT r.*, coalesce(r.purchased_item_count > t.pc, false) AS c, coalesce(r.total_spent > t.ps, false) AS s FROM receipts r, t
)
SELECT receipt_id, rewards_receipt_status, purchased_item_count, total_spent,
    CASE WHEN c AND s THEN 'both' WHEN c THEN 'count' ELSE 'spend' END AS outlier_kind
FROM f WHERE c OR s

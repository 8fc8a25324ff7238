-- Current receipts with totals and item counts taken from their items where both are known.
WITH s AS (
    SELECT receipt_id, CAST(sum(final_price) AS DECIMAL(28, 2)) AS spent, CAST(sum(quantity_purchased) AS BIGINT) AS n FROM items GROUP BY receipt_id
)
SELECT r.receipt_id, r.bonus_points_earned, r.bonus_points_reason, r.create_date, r.date_scanned, r.finished_date,
    r.modify_date, r.points_awarded_date, r.points_earned, r.purchase_date, CASE WHEN r.purchased_item_count IS NOT NULL
    THEN coalesce(s.n, r.purchased_item_count) END AS purchased_item_count, r.rewards_receipt_status, CASE WHEN
    r.total_spent IS NOT NULL THEN coalesce(s.spent, r.total_spent) END AS total_spent, r.user_id,
    r.total_spent AS reported_total_spent, r.purchased_item_count AS reported_item_count
FROM receipts r LEFT JOIN s ON r.receipt_id = s.receipt_id

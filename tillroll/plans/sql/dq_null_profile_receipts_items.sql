-- Null profile of every receipts and items column, one row per column.
WITH r AS (SELECT * FROM receipts), i AS (SELECT * FROM items),
rt AS (UNPIVOT (SELECT count(*) AS total_rows, count(receipt_id) AS receipt_id, count(bonus_points_earned) AS bonus_points_earned,
        count(bonus_points_reason) AS bonus_points_reason, count(create_date) AS create_date, count(date_scanned) AS date_scanned,
        count(finished_date) AS finished_date, count(modify_date) AS modify_date, count(points_awarded_date) AS points_awarded_date,
        count(points_earned) AS points_earned, count(purchase_date) AS purchase_date, count(purchased_item_count) AS purchased_item_count,
        count(rewards_receipt_status) AS rewards_receipt_status, count(total_spent) AS total_spent, count(user_id) AS user_id FROM r)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null),
it AS (UNPIVOT (SELECT count(*) AS total_rows, count(barcode) AS barcode, count(description) AS description,
        count(final_price) AS final_price, count(item_price) AS item_price, count(needs_review) AS needs_review,
        count(partner_item_id) AS partner_item_id, count(prevent_target_gap_points) AS prevent_target_gap_points,
        count(quantity_purchased) AS quantity_purchased, count(user_flagged_barcode) AS user_flagged_barcode,
        count(user_flagged_new_item) AS user_flagged_new_item, count(user_flagged_price) AS user_flagged_price,
        count(user_flagged_quantity) AS user_flagged_quantity FROM i)
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null),
u AS (SELECT 'receipts' AS table_name, * FROM rt UNION ALL SELECT 'receipt_items', * FROM it)
SELECT table_name, column_name, total_rows, non_null, total_rows - non_null AS missing,
    CASE WHEN total_rows > 0 THEN (total_rows - non_null) / total_rows END AS missing_rate
FROM u

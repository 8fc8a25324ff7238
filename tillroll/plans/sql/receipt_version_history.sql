-- Every version of every receipt with its number and period.
WITH v AS (
    SELECT *, CAST(epoch_ms(modify_ms) AS TIMESTAMP) AS valid_from FROM receipt_versions WHERE receipt_id IS NOT NULL
)
SELECT receipt_id, bonus_points_earned, bonus_points_reason, create_date, date_scanned, finished_date, modify_date,
    points_awarded_date, points_earned, purchase_date, purchased_item_count, rewards_receipt_status, total_spent,
    user_id,
    CAST(row_number() OVER w AS INTEGER) AS version_no, valid_from, lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY receipt_id ORDER BY modify_ms ASC NULLS FIRST, loaded_at ASC, src_file ASC, line_no ASC)

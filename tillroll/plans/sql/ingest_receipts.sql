-- One typed header row per valid receipt line, all versions.
SELECT src_file, line_no, loaded_at, receipt_id, bonus_points_earned, bonus_points_reason, create_date,
    date_scanned, finished_date, modify_date, points_awarded_date, points_earned, purchase_date,
    purchased_item_count, rewards_receipt_status, total_spent, user_id
FROM receipt_versions

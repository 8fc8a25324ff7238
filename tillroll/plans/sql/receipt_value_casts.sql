-- Totals, points and item counts of each valid receipt line cast to their types.
SELECT DISTINCT src_file, line_no, TRY_CAST(json_extract_string(j, '$.totalSpent') AS DECIMAL(18, 2)) AS total_spent,
    TRY_CAST(json_extract_string(j, '$.pointsEarned') AS DECIMAL(18, 2)) AS points_earned,
    TRY_CAST(json_extract_string(j, '$.purchasedItemCount') AS BIGINT) AS purchased_item_count
FROM receipt_lines

-- Current receipts whose item list is missing or empty.
SELECT receipt_id,
    CASE WHEN item_list IS NULL THEN 'missing' ELSE 'empty' END AS item_list,
    rewards_receipt_status, purchased_item_count, total_spent
FROM chosen_lines WHERE item_list IS NULL OR json_array_length(item_list) = 0

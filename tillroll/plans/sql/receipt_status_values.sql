-- The status key of each valid receipt line.
SELECT DISTINCT src_file, line_no, json_extract_string(j, '$.rewardsReceiptStatus') AS status FROM receipt_lines

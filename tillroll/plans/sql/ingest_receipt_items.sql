-- One row per item element of each valid receipt line.
SELECT * FROM receipt_line_items

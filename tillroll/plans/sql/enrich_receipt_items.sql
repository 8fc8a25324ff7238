-- Each current item with receipt, deduplicated user and consolidated brand attributes.
WITH du AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login DESC NULLS LAST, created_date DESC NULLS LAST,
            sign_up_source DESC NULLS LAST, role DESC NULLS LAST, state DESC NULLS LAST, active DESC NULLS LAST) AS rn
        FROM users WHERE user_id IS NOT NULL
    ) WHERE rn = 1
),
cb AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
)
SELECT i.receipt_id, i.item_index, i.barcode, i.description, i.final_price, i.quantity_purchased, r.user_id,
    r.date_scanned, CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, r.rewards_receipt_status,
    du.state AS user_state, du.sign_up_source, cb.brand_id, cb.name AS brand_name, cb.category
FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id
LEFT JOIN du ON r.user_id = du.user_id
LEFT JOIN cb ON i.barcode = cb.barcode

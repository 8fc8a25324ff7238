-- The four typed tables, restated in DuckDB SQL over the landing tables
-- user_docs, brand_docs and receipt_docs.  Each query file appends its
-- own common table expressions and final SELECT to this WITH list.
WITH
user_lines AS (
    SELECT DISTINCT src_file, line_no, doc, TRY_CAST(doc AS JSON) AS j
    FROM user_docs
    WHERE NOT regexp_matches(doc, '^\s*$') AND CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
),
users AS (
    SELECT src_file, line_no,
        json_extract_string(j, '$._id."$oid"') AS user_id,
        CASE WHEN json_type(j, '$.active') = 'BOOLEAN' THEN json_extract_string(j, '$.active') = 'true' END AS active,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.createdDate."$date"') AS BIGINT)) AS TIMESTAMP) AS created_date,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.lastLogin."$date"') AS BIGINT)) AS TIMESTAMP) AS last_login,
        json_extract_string(j, '$.role') AS role,
        json_extract_string(j, '$.signUpSource') AS sign_up_source,
        json_extract_string(j, '$.state') AS state
    FROM user_lines
),
brand_lines AS (
    SELECT DISTINCT src_file, line_no, doc, TRY_CAST(doc AS JSON) AS j
    FROM brand_docs
    WHERE NOT regexp_matches(doc, '^\s*$') AND CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
),
brands AS (
    SELECT src_file, line_no,
        json_extract_string(j, '$._id."$oid"') AS brand_id,
        json_extract_string(j, '$.barcode') AS barcode,
        json_extract_string(j, '$.brandCode') AS brand_code,
        json_extract_string(j, '$.category') AS category,
        json_extract_string(j, '$.categoryCode') AS category_code,
        json_extract_string(j, '$.cpg."$id"."$oid"') AS cpg_id,
        json_extract_string(j, '$.cpg."$ref"') AS cpg_ref,
        json_extract_string(j, '$.name') AS name,
        CASE WHEN json_type(j, '$.topBrand') = 'BOOLEAN' THEN json_extract_string(j, '$.topBrand') = 'true' END AS top_brand
    FROM brand_lines
),
receipt_lines AS (
    SELECT DISTINCT src_file, line_no, loaded_at, doc, TRY_CAST(doc AS JSON) AS j
    FROM receipt_docs
    WHERE NOT regexp_matches(doc, '^\s*$') AND CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
),
receipt_versions AS (
    SELECT src_file, line_no, loaded_at,
        TRY_CAST(json_extract_string(j, '$.modifyDate."$date"') AS BIGINT) AS modify_ms,
        json_extract_string(j, '$._id."$oid"') AS receipt_id,
        TRY_CAST(json_extract_string(j, '$.bonusPointsEarned') AS BIGINT) AS bonus_points_earned,
        json_extract_string(j, '$.bonusPointsEarnedReason') AS bonus_points_reason,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.createDate."$date"') AS BIGINT)) AS DATE) AS create_date,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.dateScanned."$date"') AS BIGINT)) AS DATE) AS date_scanned,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.finishedDate."$date"') AS BIGINT)) AS DATE) AS finished_date,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.modifyDate."$date"') AS BIGINT)) AS DATE) AS modify_date,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.pointsAwardedDate."$date"') AS BIGINT)) AS DATE) AS points_awarded_date,
        TRY_CAST(json_extract_string(j, '$.pointsEarned') AS DECIMAL(18, 2)) AS points_earned,
        CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.purchaseDate."$date"') AS BIGINT)) AS DATE) AS purchase_date,
        TRY_CAST(json_extract_string(j, '$.purchasedItemCount') AS BIGINT) AS purchased_item_count,
        json_extract_string(j, '$.rewardsReceiptStatus') AS rewards_receipt_status,
        TRY_CAST(json_extract_string(j, '$.totalSpent') AS DECIMAL(18, 2)) AS total_spent,
        json_extract_string(j, '$.userId') AS user_id,
        CASE WHEN json_type(j, '$.rewardsReceiptItemList') = 'ARRAY' THEN j -> '$.rewardsReceiptItemList' END AS item_list
    FROM receipt_lines
),
line_items AS (
    SELECT v.src_file, v.line_no, v.receipt_id, CAST(i + 1 AS INTEGER) AS item_index,
        v.item_list -> ('$[' || i || ']') AS e
    FROM receipt_versions v, range(CAST(json_array_length(v.item_list) AS BIGINT)) AS r(i)
    WHERE v.item_list IS NOT NULL
),
receipt_line_items AS (
    SELECT src_file, line_no, item_index, receipt_id,
        json_extract_string(e, '$.barcode') AS barcode,
        json_extract_string(e, '$.description') AS description,
        TRY_CAST(json_extract_string(e, '$.finalPrice') AS DECIMAL(18, 2)) AS final_price,
        TRY_CAST(json_extract_string(e, '$.itemPrice') AS DECIMAL(18, 2)) AS item_price,
        CASE WHEN json_type(e, '$.needsReview') = 'BOOLEAN' THEN json_extract_string(e, '$.needsReview') = 'true' END AS needs_review,
        json_extract_string(e, '$.partnerItemId') AS partner_item_id,
        CASE WHEN json_type(e, '$.preventTargetGapPoints') = 'BOOLEAN' THEN json_extract_string(e, '$.preventTargetGapPoints') = 'true' END AS prevent_target_gap_points,
        TRY_CAST(json_extract_string(e, '$.quantityPurchased') AS BIGINT) AS quantity_purchased,
        json_extract_string(e, '$.userFlaggedBarcode') AS user_flagged_barcode,
        CASE WHEN json_type(e, '$.userFlaggedNewItem') = 'BOOLEAN' THEN json_extract_string(e, '$.userFlaggedNewItem') = 'true' END AS user_flagged_new_item,
        TRY_CAST(json_extract_string(e, '$.userFlaggedPrice') AS DECIMAL(18, 2)) AS user_flagged_price,
        TRY_CAST(json_extract_string(e, '$.userFlaggedQuantity') AS BIGINT) AS user_flagged_quantity
    FROM line_items
),
chosen_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY receipt_id
            ORDER BY modify_ms DESC NULLS LAST, loaded_at DESC NULLS LAST, src_file DESC NULLS LAST, line_no DESC NULLS LAST
        ) AS rn
        FROM receipt_versions
        WHERE receipt_id IS NOT NULL
    ) WHERE rn = 1
),
receipts AS (
    SELECT receipt_id, bonus_points_earned, bonus_points_reason, create_date, date_scanned, finished_date,
        modify_date, points_awarded_date, points_earned, purchase_date, purchased_item_count,
        rewards_receipt_status, total_spent, user_id
    FROM chosen_lines
),
items AS (
    SELECT li.receipt_id, li.item_index, li.barcode, li.description, li.final_price, li.item_price,
        li.needs_review, li.partner_item_id, li.prevent_target_gap_points, li.quantity_purchased,
        li.user_flagged_barcode, li.user_flagged_new_item, li.user_flagged_price, li.user_flagged_quantity
    FROM receipt_line_items li
    JOIN chosen_lines c ON li.src_file = c.src_file AND li.line_no = c.line_no
)

-- Audit checks with the default thresholds.
WITH pairs AS (SELECT user_id, created_date, count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY ALL),
ids AS (SELECT user_id, max(n) > 1 AS repeated FROM pairs GROUP BY user_id),
rolled AS (SELECT receipt_id, sum(final_price) AS spent, sum(quantity_purchased) AS qty FROM items GROUP BY receipt_id),
checks AS (
    SELECT 'users_duplicate_ids' AS check_name, count(*) FILTER (WHERE repeated) AS failed, count(*) AS total, 0.01 AS t FROM ids
    UNION ALL SELECT 'users_missing_sign_up_source', count(*) FILTER (WHERE sign_up_source IS NULL), count(*), 0.05 FROM users
    UNION ALL SELECT 'brands_missing_category_code', count(*) FILTER (WHERE category_code IS NULL), count(*), 0.50 FROM brands
    UNION ALL SELECT 'brands_shared_barcodes', count(*) FILTER (WHERE n > 1), count(*), 0.01
        FROM (SELECT barcode, count(*) AS n FROM brands WHERE barcode IS NOT NULL GROUP BY barcode)
    UNION ALL SELECT 'receipts_unknown_user',
        count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)), count(*), 0.05
        FROM receipts
    UNION ALL SELECT 'receipts_spend_mismatch', count(*) FILTER (WHERE r.total_spent <> s.spent), count(*), 0.02
        FROM receipts r LEFT JOIN rolled s ON r.receipt_id = s.receipt_id
    UNION ALL SELECT 'receipts_count_mismatch', count(*) FILTER (WHERE r.purchased_item_count <> s.qty), count(*), 0.02
        FROM receipts r LEFT JOIN rolled s ON r.receipt_id = s.receipt_id
    UNION ALL SELECT 'items_missing_barcode', count(*) FILTER (WHERE barcode IS NULL), count(*), 0.50 FROM items
    UNION ALL SELECT 'items_unmatched_barcode',
        count(*) FILTER (WHERE barcode IS NOT NULL AND barcode NOT IN (SELECT barcode FROM brands WHERE barcode IS NOT NULL)), count(*), 0.25
        FROM items
)
SELECT check_name, CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total,
    CASE WHEN total > 0 THEN failed / total END AS rate,
    coalesce(CASE WHEN total > 0 THEN failed / total END > t, false) AS breached
FROM checks

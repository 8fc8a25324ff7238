-- Rows read, stored, corrected and left unresolved for each clean table.
WITH repaired AS (
    WITH s AS (
        SELECT receipt_id, CAST(sum(final_price) AS DECIMAL(28, 2)) AS spent, CAST(sum(quantity_purchased) AS BIGINT) AS n FROM items GROUP BY receipt_id
    )
    SELECT r.receipt_id, r.bonus_points_earned, r.bonus_points_reason, r.create_date, r.date_scanned, r.finished_date,
        r.modify_date, r.points_awarded_date, r.points_earned, r.purchase_date, CASE WHEN r.purchased_item_count IS NOT NULL
        THEN coalesce(s.n, r.purchased_item_count) END AS purchased_item_count, r.rewards_receipt_status, CASE WHEN
        r.total_spent IS NOT NULL THEN coalesce(s.spent, r.total_spent) END AS total_spent, r.user_id,
        r.total_spent AS reported_total_spent, r.purchased_item_count AS reported_item_count
    FROM receipts r LEFT JOIN s ON r.receipt_id = s.receipt_id
),
labelled AS (
    WITH nm AS (
        SELECT barcode, brand_id, name, list_filter(string_split_regex(lower(name), '\s+'), lambda x: x <> '') AS nw
        FROM brands WHERE name IS NOT NULL
    ),
    it AS (
        SELECT receipt_id, item_index, barcode, description,
            CASE WHEN barcode NOT IN ('4011', '1234') THEN barcode END AS code,
            list_filter(string_split_regex(lower(description), '\s+'), lambda x: x <> '') AS w
        FROM items
    ),
    by_code AS (
        SELECT receipt_id, item_index, name AS brand_name FROM (
            SELECT it.receipt_id, it.item_index, nm.name, row_number() OVER (
                PARTITION BY it.receipt_id, it.item_index
                ORDER BY CASE WHEN len(nw) BETWEEN 1 AND 4 AND w[1:len(nw)] = nw THEN len(nw) ELSE 0 END DESC, brand_id NULLS LAST, name
            ) AS rn
            FROM it JOIN nm ON it.code = nm.barcode
        ) WHERE rn = 1
    ),
    by_text AS (
        SELECT receipt_id, item_index, name AS brand_name FROM (
            SELECT it.receipt_id, it.item_index, nm.name,
                row_number() OVER (PARTITION BY it.receipt_id, it.item_index ORDER BY len(nw) DESC, name) AS rn
            FROM it JOIN nm ON it.w[1] = nm.nw[1] AND len(nw) BETWEEN 1 AND 4 AND it.w[1:len(nw)] = nw
        ) WHERE rn = 1
    )
    SELECT it.receipt_id, it.item_index, it.barcode, it.description, coalesce(c.brand_name, t.brand_name) AS brand_name,
        CASE WHEN c.brand_name IS NOT NULL THEN 'barcode' WHEN t.brand_name IS NOT NULL THEN 'description' ELSE 'none' END AS brand_source
    FROM it
    LEFT JOIN by_code c ON it.receipt_id = c.receipt_id AND it.item_index = c.item_index
    LEFT JOIN by_text t ON it.receipt_id = t.receipt_id AND it.item_index = t.item_index
)
SELECT 'users' AS table_name, count(*) AS rows_in, count(DISTINCT user_id) AS rows_stored, 0 AS rows_corrected, 0 AS rows_unresolved FROM users
UNION ALL SELECT 'brands', count(*), count(DISTINCT barcode), 0, 0 FROM brands
UNION ALL SELECT 'receipts', count(*), count(*),
    count(*) FILTER (total_spent IS DISTINCT FROM reported_total_spent OR purchased_item_count IS DISTINCT FROM reported_item_count),
    count(*) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
FROM repaired
UNION ALL SELECT 'receipt_items', count(*), count(*), count(*) FILTER (brand_source = 'description'), count(*) FILTER (brand_source = 'none')
FROM labelled

-- One brand per item: of the brands on its barcode, the one that starts the
-- description with most words, or else the first; without such a barcode, the brand
-- that starts the description.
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

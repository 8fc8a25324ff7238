-- Items without a usable barcode take the one most items described alike carry.
WITH it AS (
    SELECT receipt_id, item_index, description, barcode AS reported_barcode,
        CASE WHEN barcode NOT IN ('4011', '1234') THEN barcode END AS code,
        nullif(nullif(trim(regexp_replace(lower(description), '\s+', ' ', 'g')), ''), 'item not found') AS t
    FROM items
),
votes AS (SELECT t, code, count(*) AS n FROM it WHERE t IS NOT NULL AND code IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY t ORDER BY n DESC, code) AS rn FROM votes) WHERE rn = 1)
SELECT receipt_id, item_index, description, reported_barcode, coalesce(it.code, b.code) AS barcode,
    CASE WHEN it.code IS NOT NULL THEN 'reported' WHEN b.code IS NOT NULL THEN 'description' ELSE 'none' END AS barcode_source,
    CASE WHEN it.code IS NULL THEN b.n END AS supporting_items
FROM it LEFT JOIN best b ON it.t = b.t

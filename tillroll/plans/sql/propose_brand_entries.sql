-- Proposed catalogue entries for unknown barcodes from brands inferred in their descriptions.
WITH known AS (SELECT DISTINCT barcode FROM brands WHERE barcode IS NOT NULL),
cand AS (
    SELECT receipt_id, item_index, description, barcode FROM items
    WHERE description IS NOT NULL AND (barcode IS NULL OR barcode NOT IN (SELECT barcode FROM known))
),
nm AS (
    SELECT name, list_filter(string_split_regex(lower(name), '\s+'), lambda x: x <> '') AS w FROM brands WHERE name IS NOT NULL
),
nk AS (
    SELECT array_to_string(w, ' ') AS key, len(w) AS nw, min(name) AS name FROM nm
    WHERE len(w) BETWEEN 1 AND 4 GROUP BY 1, 2
),
cw AS (SELECT *, list_filter(string_split_regex(lower(description), '\s+'), lambda x: x <> '') AS w FROM cand),
pre AS (
    SELECT cw.receipt_id, cw.item_index, cw.barcode, r.n, array_to_string(cw.w[1:r.n], ' ') AS key
    FROM cw, range(1, 5) AS r(n) WHERE len(cw.w) >= r.n
),
m AS (SELECT pre.*, nk.name FROM pre JOIN nk ON pre.key = nk.key AND pre.n = nk.nw),
inferred AS (SELECT receipt_id, item_index, barcode, arg_max(name, n) AS inferred_brand FROM m GROUP BY ALL),
votes AS (SELECT barcode, inferred_brand, count(*) AS s FROM inferred WHERE barcode IS NOT NULL GROUP BY ALL),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY s DESC, inferred_brand) AS rn FROM votes)
    WHERE rn = 1
),
tot AS (
    SELECT barcode, count(*) AS items, count(DISTINCT receipt_id) AS receipts FROM items
    WHERE barcode IN (SELECT barcode FROM best) GROUP BY barcode
)
SELECT best.barcode, best.inferred_brand AS proposed_brand, best.s AS supporting_items, tot.items, tot.receipts
FROM best JOIN tot ON best.barcode = tot.barcode

-- Unmatched items attributed to the brand name equal to the most leading words (1 to 4) of the description.
WITH known AS (SELECT DISTINCT barcode FROM brands WHERE barcode IS NOT NULL),
cand AS (
    SELECT receipt_id, item_index, description FROM items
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
    SELECT cw.receipt_id, cw.item_index, cw.description, r.n, array_to_string(cw.w[1:r.n], ' ') AS key
    FROM cw, range(1, 5) AS r(n) WHERE len(cw.w) >= r.n
),
m AS (SELECT pre.*, nk.name FROM pre JOIN nk ON pre.key = nk.key AND pre.n = nk.nw)
SELECT receipt_id, item_index, description, arg_max(name, n) AS inferred_brand FROM m GROUP BY ALL

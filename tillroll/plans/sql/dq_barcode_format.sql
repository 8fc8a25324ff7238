-- Numeric, other and missing barcodes per table.
WITH k AS (
    SELECT 'brands' AS table_name, barcode FROM brands
    UNION ALL SELECT 'items', barcode FROM items
)
SELECT table_name,
    CASE WHEN barcode IS NULL THEN 'null' WHEN regexp_full_match(barcode, '[0-9]+') THEN 'numeric' ELSE 'other' END AS kind,
    count(*) AS rows, count(DISTINCT barcode) AS distinct_barcodes
FROM k GROUP BY ALL

-- Items matched to a brand, unmatched, or without barcode.
WITH c AS (
    SELECT i.barcode, CASE WHEN i.barcode IS NULL THEN 'no_barcode'
        WHEN i.barcode IN (SELECT barcode FROM brands WHERE barcode IS NOT NULL) THEN 'matched' ELSE 'unmatched' END AS coverage
    FROM items i
)
SELECT coverage, count(*) AS items, count(*) / (SELECT count(*) FROM items) AS share, count(DISTINCT barcode) AS distinct_barcodes
FROM c GROUP BY coverage

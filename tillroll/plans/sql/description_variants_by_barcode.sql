-- Barcodes with several descriptions that differ beyond case and spacing.
WITH d AS (
    SELECT barcode, receipt_id, nullif(trim(regexp_replace(lower(description), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')), '') AS description
    FROM items WHERE barcode IS NOT NULL
)
SELECT barcode, count(DISTINCT description) AS variants, count(*) AS items,
       count(description) AS described_items, count(DISTINCT receipt_id) AS receipts
FROM d GROUP BY barcode HAVING count(DISTINCT description) > 1

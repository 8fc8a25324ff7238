-- Barcodes on more than 1% of the items that have a barcode (exact counts).
SELECT barcode, count(*) AS approx_items FROM items WHERE barcode IS NOT NULL GROUP BY barcode
HAVING count(*) > 0.01 * (SELECT count(*) FROM items WHERE barcode IS NOT NULL)

-- Barcodes on more than one brand row.
SELECT barcode, count(*) AS cnt FROM brands GROUP BY barcode HAVING count(*) > 1

-- Brand rows whose barcode is shared.
SELECT brand_id, barcode, brand_code, category, category_code, cpg_id, cpg_ref, name, top_brand, src_file, line_no
FROM brands WHERE barcode IN (SELECT barcode FROM brands WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) > 1)

-- One brand row per barcode, lowest brand id first.
SELECT brand_id, barcode, brand_code, category, category_code, cpg_id, cpg_ref, name, top_brand FROM (
    SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
    FROM brands WHERE barcode IS NOT NULL
) WHERE rn = 1

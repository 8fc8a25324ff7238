-- One typed row per valid brand line.
SELECT src_file, line_no, brand_id, barcode, brand_code, category, category_code, cpg_id, cpg_ref, name, top_brand FROM brands

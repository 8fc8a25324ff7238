-- Null profile of all nine brand columns.
SELECT count(*) AS total_rows,
    count(brand_id) AS non_null_brand_id, count(barcode) AS non_null_barcode, count(brand_code) AS non_null_brand_code,
    count(category) AS non_null_category, count(category_code) AS non_null_category_code, count(cpg_id) AS non_null_cpg_id,
    count(cpg_ref) AS non_null_cpg_ref, count(name) AS non_null_name, count(top_brand) AS non_null_top_brand,
    count(*) - count(brand_id) AS missing_brand_id, count(*) - count(barcode) AS missing_barcode,
    count(*) - count(brand_code) AS missing_brand_code, count(*) - count(category) AS missing_category,
    count(*) - count(category_code) AS missing_category_code, count(*) - count(cpg_id) AS missing_cpg_id,
    count(*) - count(cpg_ref) AS missing_cpg_ref, count(*) - count(name) AS missing_name,
    count(*) - count(top_brand) AS missing_top_brand
FROM brands

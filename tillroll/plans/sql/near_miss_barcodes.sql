-- Every item barcode against every catalogue barcode, kept where one typing error apart.
WITH named AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
),
codes AS (SELECT barcode, count(*) AS items FROM items WHERE barcode NOT IN ('4011', '1234') GROUP BY barcode)
SELECT c.barcode, n.barcode AS near_barcode, c.items, c.barcode IN (SELECT barcode FROM named) AS in_catalogue, n.name AS near_brand
FROM codes c JOIN named n ON abs(length(c.barcode) - length(n.barcode)) <= 1 AND damerau_levenshtein(c.barcode, n.barcode) = 1

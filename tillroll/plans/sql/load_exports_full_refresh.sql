-- Rows written per table by a full refresh.
WITH q AS (
    SELECT DISTINCT table_name, src_file, line_no FROM (
        SELECT 'user_docs' AS table_name, src_file, line_no, doc FROM user_docs
        UNION ALL SELECT 'brand_docs', src_file, line_no, doc FROM brand_docs
        UNION ALL SELECT 'receipt_docs', src_file, line_no, doc FROM receipt_docs
    ) WHERE NOT regexp_matches(doc, '^\s*$') AND NOT (CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END)
)
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'brands', count(*) FROM brands
UNION ALL SELECT 'receipts', count(*) FROM receipts
UNION ALL SELECT 'receipt_items', count(*) FROM items
UNION ALL SELECT 'quarantine', count(*) FROM q

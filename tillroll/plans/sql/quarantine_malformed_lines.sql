-- Distinct landed lines that are neither blank nor exactly one JSON object.
WITH a AS (
    SELECT 'user_docs' AS table_name, src_file, line_no, doc FROM user_docs
    UNION ALL SELECT 'brand_docs', src_file, line_no, doc FROM brand_docs
    UNION ALL SELECT 'receipt_docs', src_file, line_no, doc FROM receipt_docs
)
SELECT DISTINCT table_name, src_file, line_no, doc, CAST(length(doc) AS INTEGER) AS doc_length FROM a
WHERE NOT regexp_matches(doc, '^\s*$') AND NOT (CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END)

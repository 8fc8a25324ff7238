-- Landing repeats and repeated documents per landing table.
WITH a AS (
    SELECT 'user_docs' AS table_name, src_file, line_no, doc FROM user_docs
    UNION ALL SELECT 'brand_docs', src_file, line_no, doc FROM brand_docs
    UNION ALL SELECT 'receipt_docs', src_file, line_no, doc FROM receipt_docs
),
l AS (SELECT table_name, src_file, line_no, count(*) AS copies, max(doc) AS doc FROM a GROUP BY ALL)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_lines,
    CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, count(*) - count(DISTINCT doc) AS repeated_docs
FROM l GROUP BY table_name

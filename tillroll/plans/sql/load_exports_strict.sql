-- Per export: whether it loads whole, and its first malformed line.
WITH l AS (
    SELECT DISTINCT 'user_docs' AS table_name, src_file, line_no, doc FROM user_docs
    UNION ALL SELECT DISTINCT 'brand_docs', src_file, line_no, doc FROM brand_docs
    UNION ALL SELECT DISTINCT 'receipt_docs', src_file, line_no, doc FROM receipt_docs
),
k AS (
    SELECT *, CASE WHEN regexp_matches(doc, '^\s*$') THEN 'blank'
        WHEN CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END THEN 'valid' ELSE 'malformed' END AS kind
    FROM l
),
c AS (
    SELECT table_name, count(*) FILTER (kind = 'valid') AS valid, count(*) FILTER (kind = 'malformed') AS malformed,
        min((src_file, line_no)) FILTER (kind = 'malformed') AS first_bad
    FROM k GROUP BY table_name
)
SELECT t.table_name, coalesce(malformed, 0) = 0 AS loaded, CASE WHEN malformed > 0 THEN 0 ELSE coalesce(valid, 0) END AS documents_loaded,
    coalesce(malformed, 0) AS malformed_lines, first_bad[1] AS first_bad_file, first_bad[2] AS first_bad_line
FROM (VALUES ('user_docs'), ('brand_docs'), ('receipt_docs')) AS t(table_name) LEFT JOIN c ON c.table_name = t.table_name

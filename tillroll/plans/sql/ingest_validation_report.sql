-- Per export file: rows, distinct lines, repeats, blank, malformed, valid, missing ids.
WITH a AS (
    SELECT 'user_docs' AS table_name, src_file, line_no, doc FROM user_docs
    UNION ALL SELECT 'brand_docs', src_file, line_no, doc FROM brand_docs
    UNION ALL SELECT 'receipt_docs', src_file, line_no, doc FROM receipt_docs
),
k AS (
    SELECT table_name, src_file, line_no, doc,
        CASE WHEN regexp_matches(doc, '^\s*$') THEN 'blank'
             WHEN CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END THEN 'valid' ELSE 'malformed' END AS kind
    FROM a
),
l AS (
    SELECT table_name, src_file, line_no, count(*) AS copies, max(kind) AS kind,
        bool_or(CASE WHEN kind = 'valid' THEN json_extract_string(doc, '$._id."$oid"') IS NULL ELSE false END) AS missing_id
    FROM k GROUP BY ALL
)
SELECT table_name, src_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_lines,
    CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
    count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
    count(*) FILTER (WHERE kind = 'valid') AS valid_lines, count(*) FILTER (WHERE missing_id) AS missing_id
FROM l GROUP BY table_name, src_file

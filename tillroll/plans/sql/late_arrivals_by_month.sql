-- How late receipt lines land after their scan, per scan month.
WITH v AS (
    SELECT date_scanned, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date_scanned AS INTEGER) AS late
    FROM receipt_versions WHERE date_scanned IS NOT NULL
)
SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, count(*) AS lines,
    count(*) FILTER (WHERE late > 2) AS late_lines, CAST(max(late) AS INTEGER) AS max_lateness_days
FROM v GROUP BY 1

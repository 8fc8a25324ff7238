-- Per brand: buyers, returning buyers and the median days between purchase days.
WITH named AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1
),
days AS (
    SELECT DISTINCT n.name AS brand_name, r.user_id, r.date_scanned
    FROM items i JOIN named n ON i.barcode = n.barcode JOIN receipts r ON i.receipt_id = r.receipt_id
    WHERE n.name IS NOT NULL AND r.user_id IS NOT NULL AND r.date_scanned IS NOT NULL
),
users_per_brand AS (SELECT brand_name, user_id, count(*) AS n FROM days GROUP BY ALL),
gaps AS (
    SELECT brand_name, date_scanned - lag(date_scanned) OVER (PARTITION BY brand_name, user_id ORDER BY date_scanned) AS gap FROM days
)
SELECT u.brand_name, count(*) AS buyers, count(*) FILTER (n > 1) AS repeat_buyers, count(*) FILTER (n > 1) / count(*)::DOUBLE AS repeat_rate,
    any_value(g.median_gap) AS median_days_between
FROM users_per_brand u
JOIN (SELECT brand_name, quantile_cont(gap::DOUBLE, 0.5) AS median_gap FROM gaps GROUP BY brand_name) g ON g.brand_name = u.brand_name
GROUP BY u.brand_name

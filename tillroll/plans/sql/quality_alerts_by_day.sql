-- Failures per check and landing day, against the 28 rows before.
WITH landed AS (SELECT src_file, line_no, min(loaded_at) AS first_landed, count(*) AS n FROM receipt_docs GROUP BY ALL),
it AS (
    SELECT CAST(timezone('UTC', l.first_landed) AS DATE) AS landing_day, i.barcode
    FROM receipt_line_items i JOIN landed l ON i.src_file = l.src_file AND i.line_no = l.line_no
),
figures AS (
    SELECT 'items_missing_barcode' AS check_name, landing_day, count(*) FILTER (barcode IS NULL) AS failed, count(*) AS total FROM it GROUP BY landing_day
    UNION ALL
    SELECT 'items_unmatched_barcode', landing_day,
        count(*) FILTER (barcode IS NOT NULL AND barcode NOT IN (SELECT barcode FROM brands WHERE barcode IS NOT NULL)), count(*) FROM it GROUP BY landing_day
    UNION ALL
    SELECT 'receipts_unknown_user', CAST(timezone('UTC', loaded_at) AS DATE),
        count(*) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)), count(*) FROM receipt_versions GROUP BY 2
    UNION ALL
    SELECT 'lines_repeated', CAST(timezone('UTC', first_landed) AS DATE), sum(n - 1), sum(n) FROM landed GROUP BY 2
),
rated AS (SELECT *, failed / total::DOUBLE AS rate FROM figures),
before AS (
    SELECT *, list(rate) OVER (PARTITION BY check_name ORDER BY landing_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rates FROM rated
),
middle AS (SELECT *, CASE WHEN len(rates) = 28 THEN list_median(rates) END AS usual FROM before),
bounded AS (
    SELECT *, usual + greatest(0.05, 4.45 * list_median(list_transform(rates, lambda x: abs(x - usual)))) AS alert_above FROM middle
)
SELECT check_name, landing_day, failed, total, rate, usual, CASE WHEN usual IS NOT NULL THEN alert_above END AS alert_above,
    coalesce(total >= 20 AND rate > alert_above + 1e-9, false) AS alert
FROM bounded

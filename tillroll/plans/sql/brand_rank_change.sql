-- Top 5 of the latest month beside the previous month.
WITH m AS (SELECT CAST(date_trunc('month', max(date_scanned)) AS DATE) AS m FROM receipts),
monthly AS (
    SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, i.barcode,
        count(DISTINCT i.receipt_id) AS receipts
    FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id, m
    WHERE r.date_scanned >= CAST(m.m - INTERVAL 1 MONTH AS DATE) AND r.date_scanned < CAST(m.m + INTERVAL 1 MONTH AS DATE)
    GROUP BY ALL
),
ranked AS (
    SELECT scan_month, barcode, receipts,
        row_number() OVER (PARTITION BY scan_month ORDER BY receipts DESC, barcode ASC NULLS LAST) AS rk
    FROM monthly
),
cur AS (SELECT ranked.* FROM ranked, m WHERE scan_month = m.m AND rk <= 5),
prev AS (SELECT ranked.* FROM ranked, m WHERE scan_month = CAST(m.m - INTERVAL 1 MONTH AS DATE) AND rk <= 5)
SELECT CASE WHEN cur.rk IS NOT NULL THEN cur.barcode ELSE prev.barcode END AS barcode,
    CAST(cur.rk AS INTEGER) AS rank_latest, cur.receipts AS receipts_latest,
    CAST(prev.rk AS INTEGER) AS rank_previous, prev.receipts AS receipts_previous,
    CAST(prev.rk - cur.rk AS INTEGER) AS rank_change
FROM cur FULL OUTER JOIN prev ON cur.barcode IS NOT DISTINCT FROM prev.barcode

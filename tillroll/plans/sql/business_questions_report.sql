-- The answers to the six business questions, numbered within each question.
WITH latest AS (SELECT CAST(date_trunc('month', max(date_scanned)) AS DATE) AS m FROM receipts),
labels AS (SELECT barcode, max(name) AS name FROM brands WHERE barcode IS NOT NULL GROUP BY barcode),
recent AS (SELECT user_id FROM users WHERE created_date >= (SELECT max(created_date) FROM users) - INTERVAL 6 MONTH),
scanned AS (
    SELECT i.receipt_id, i.barcode, i.description, i.final_price, r.user_id, r.date_scanned, m
    FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id, latest
),
cents AS (
    SELECT rewards_receipt_status AS status, CAST(sum(total_spent) * 100 AS HUGEINT) AS c, count(total_spent) AS n, sum(purchased_item_count) AS bought
    FROM receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY 1
),
cohort AS (SELECT s.* FROM scanned s JOIN recent u ON s.user_id = u.user_id),
bought AS (SELECT c.*, b.name FROM cohort c LEFT JOIN brands b ON c.barcode = b.barcode),
measures AS (
    SELECT 1 AS question, 5 AS most, barcode AS subject, max(description) AS description, CAST(count(DISTINCT receipt_id) AS DECIMAL(28, 2)) AS measure
    FROM scanned WHERE date_scanned >= m AND date_scanned < CAST(m + INTERVAL 1 MONTH AS DATE) GROUP BY barcode
    UNION ALL
    SELECT 2, 7, barcode, max(description), count(DISTINCT receipt_id)
    FROM scanned WHERE date_scanned >= CAST(m - INTERVAL 1 MONTH AS DATE) AND date_scanned <= m GROUP BY barcode
    UNION ALL
    SELECT 3, 2, status, NULL, CASE WHEN n > 0 THEN CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(18, 2)) END FROM cents
    UNION ALL
    SELECT 4, 2, status, NULL, bought FROM cents
    UNION ALL
    SELECT 5, 1, barcode, max(description), sum(final_price) FROM bought GROUP BY barcode
    UNION ALL
    SELECT 6, 5, barcode, max(description), count(DISTINCT receipt_id) FROM bought GROUP BY barcode
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY question ORDER BY measure DESC NULLS LAST, subject ASC NULLS LAST) AS position FROM measures
)
SELECT question, position, subject, CASE WHEN question NOT IN (3, 4) THEN name END AS brand_name, description, measure
FROM placed LEFT JOIN labels ON subject = barcode WHERE position <= most

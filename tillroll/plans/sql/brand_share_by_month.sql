-- Consolidated brands' share of items and spend per scan month.
WITH mi AS (
    SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, i.barcode, i.final_price
    FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id WHERE r.date_scanned IS NOT NULL
),
tot AS (SELECT scan_month, count(*) AS n, sum(final_price) AS s FROM mi GROUP BY 1),
cb AS (
    SELECT barcode, name FROM (
        SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY brand_id ASC NULLS LAST, src_file, line_no) AS rn
        FROM brands WHERE barcode IS NOT NULL
    ) WHERE rn = 1 AND name IS NOT NULL
),
pb AS (
    SELECT mi.scan_month, cb.name AS brand_name, count(*) AS items, CAST(sum(mi.final_price) AS DECIMAL(28, 2)) AS spend
    FROM mi JOIN cb ON mi.barcode = cb.barcode GROUP BY 1, 2
)
SELECT pb.scan_month, pb.brand_name, pb.items, pb.spend, CAST(pb.items AS DOUBLE) / tot.n AS item_share,
    CASE WHEN tot.s <> 0 THEN CAST(pb.spend AS DOUBLE) / CAST(tot.s AS DOUBLE) END AS spend_share
FROM pb JOIN tot ON pb.scan_month = tot.scan_month

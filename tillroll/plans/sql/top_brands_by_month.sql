-- Top 5 barcodes by distinct receipts in every scan month.
WITH monthly AS (
    SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month, i.barcode,
        count(DISTINCT i.receipt_id) AS receipts_scanned
    FROM items i JOIN receipts r ON i.receipt_id = r.receipt_id
    WHERE r.date_scanned IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT scan_month, CAST(row_number() OVER (PARTITION BY scan_month
        ORDER BY receipts_scanned DESC, barcode ASC NULLS LAST) AS INTEGER) AS rank, barcode, receipts_scanned
    FROM monthly
)
SELECT * FROM ranked WHERE rank <= 5

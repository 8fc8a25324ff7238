-- Status changes between consecutive versions of a receipt.
WITH v AS (
    SELECT receipt_id, rewards_receipt_status AS to_status,
        lag(rewards_receipt_status) OVER w AS from_status, row_number() OVER w AS n
    FROM receipt_versions WHERE receipt_id IS NOT NULL
    WINDOW w AS (PARTITION BY receipt_id ORDER BY modify_ms ASC NULLS FIRST, loaded_at, src_file, line_no)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT receipt_id) AS receipts
FROM v WHERE n > 1 GROUP BY ALL

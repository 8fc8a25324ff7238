-- Receipts landed in several versions, first and final status.
WITH v AS (
    SELECT receipt_id, rewards_receipt_status,
        row_number() OVER (PARTITION BY receipt_id ORDER BY modify_ms ASC NULLS FIRST, loaded_at, src_file, line_no) AS o,
        row_number() OVER (PARTITION BY receipt_id ORDER BY modify_ms DESC NULLS LAST, loaded_at DESC, src_file DESC, line_no DESC) AS n,
        count(*) OVER (PARTITION BY receipt_id) AS versions
    FROM receipt_versions WHERE receipt_id IS NOT NULL
)
SELECT receipt_id, max(versions) AS versions, max(rewards_receipt_status) FILTER (WHERE o = 1) AS first_status,
    max(rewards_receipt_status) FILTER (WHERE n = 1) AS final_status,
    (max(rewards_receipt_status) FILTER (WHERE o = 1)) IS DISTINCT FROM (max(rewards_receipt_status) FILTER (WHERE n = 1)) AS status_changed
FROM v GROUP BY receipt_id HAVING max(versions) > 1

-- Receipts whose dates are out of order.
WITH f AS (
    SELECT receipt_id, coalesce(purchase_date > date_scanned, false) AS purchase_after_scan,
        coalesce(finished_date < date_scanned, false) AS finished_before_scan,
        coalesce(points_awarded_date < date_scanned, false) AS awarded_before_scan,
        coalesce(modify_date < create_date, false) AS modified_before_created
    FROM receipts
)
SELECT * FROM f WHERE purchase_after_scan OR finished_before_scan OR awarded_before_scan OR modified_before_created

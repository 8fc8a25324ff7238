-- Mean purchased item count per status.
SELECT rewards_receipt_status, round(avg(CAST(purchased_item_count AS DOUBLE)), 2) AS average_items FROM receipts GROUP BY 1

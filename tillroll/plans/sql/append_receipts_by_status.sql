-- Finished receipts appended to all others: the current receipts table.
SELECT * FROM receipts

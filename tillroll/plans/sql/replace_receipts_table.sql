-- The current receipts table after being written twice to one place.
SELECT * FROM receipts

-- Items of the newest version of each receipt.
SELECT * FROM items

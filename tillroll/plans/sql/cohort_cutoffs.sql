-- The newest account's creation time shifted by whole months.
SELECT max(created_date) AS newest, max(created_date) + INTERVAL 1 MONTH AS plus_one_month,
    max(created_date) - INTERVAL 1 MONTH AS minus_one_month, max(created_date) - INTERVAL 6 MONTH AS minus_six_months
FROM users

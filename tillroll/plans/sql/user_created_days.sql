-- Users per creation day.
SELECT CAST(created_date AS DATE) AS created_day, count(*) AS users FROM users WHERE created_date IS NOT NULL GROUP BY 1

-- Share of user ids with a repeated (user_id, created_date) pair.
WITH pairs AS (SELECT user_id, created_date, count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY ALL),
ids AS (SELECT user_id, max(n) > 1 AS repeated FROM pairs GROUP BY user_id)
SELECT count(*) FILTER (WHERE repeated) AS num_duplicated_user_id, count(*) AS num_total_user_id,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE repeated) / count(*) END AS duplicated_pct
FROM ids

-- Null profile of five user columns.
SELECT count(*) AS total_rows, count(user_id) AS non_null_user_id, count(active) AS non_null_active,
    count(created_date) AS non_null_created_date, count(role) AS non_null_role, count(sign_up_source) AS non_null_sign_up_source,
    count(*) - count(user_id) AS missing_user_id, count(*) - count(active) AS missing_active,
    count(*) - count(created_date) AS missing_created_date, count(*) - count(role) AS missing_role,
    count(*) - count(sign_up_source) AS missing_sign_up_source
FROM users

-- One typed row per valid users line.
SELECT src_file, line_no, user_id, active, created_date, last_login, role, sign_up_source, state FROM users

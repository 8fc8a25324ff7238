-- Creation time of each valid user line.
SELECT DISTINCT src_file, line_no, CAST(epoch_ms(TRY_CAST(json_extract_string(j, '$.createdDate."$date"') AS BIGINT)) AS TIMESTAMP) AS created
FROM user_lines

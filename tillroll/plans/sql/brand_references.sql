-- Id and maker reference of each valid brand line.
SELECT DISTINCT src_file, line_no, json_extract_string(j, '$._id."$oid"') AS brand_id,
    json_extract_string(j, '$.cpg."$id"."$oid"') AS cpg_id, json_extract_string(j, '$.cpg."$ref"') AS cpg_ref
FROM brand_lines

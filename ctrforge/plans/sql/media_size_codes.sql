SELECT media_size_code, code_val, width, height,
       CASE WHEN height <> 0 THEN CAST(width AS DOUBLE) / height END AS size_ratio
FROM (SELECT code_id AS media_size_code, code_val,
       TRY_CAST(split_part(code_val, '_', 1) AS INTEGER) AS width,
       TRY_CAST(CASE WHEN strpos(code_val, '_') > 0 THEN substr(code_val, strpos(code_val, '_') + 1) END AS INTEGER) AS height
FROM code_table
WHERE code_tp_id = 'MEDIA_SIZE_CODE' AND (code_id IS NULL OR code_id NOT IN ('99', '16')))

WITH media AS (SELECT CAST(s.no AS VARCHAR) AS media_script_no, CAST(s.mediasite_no AS VARCHAR) AS mediasite_no,
       s.userid AS media_id, p.script_tp_code, p.media_size_code, s.product_type AS ending_type,
       s.m_bacon_yn, s.advrts_stle_tp_code, CAST(t.scate AS VARCHAR) AS media_cate_info, c.ctgr_nm AS media_cate_name
FROM media_script s
JOIN media_site t ON t.no = s.mediasite_no AND t.scate BETWEEN 1 AND 17
JOIN media_category m ON m.ctgr_sort_no = t.scate
JOIN category_info c ON c.ctgr_seq_new = m.ctgr_seq
JOIN placement p ON p.par_seq = s.no AND p.par_evlt_tp_code = '04'),
sizes AS (
  SELECT media_size_code, width, height, CASE WHEN height <> 0 THEN CAST(width AS DOUBLE) / height END AS size_ratio
  FROM (SELECT code_id AS media_size_code, code_val,
       TRY_CAST(split_part(code_val, '_', 1) AS INTEGER) AS width,
       TRY_CAST(CASE WHEN strpos(code_val, '_') > 0 THEN substr(code_val, strpos(code_val, '_') + 1) END AS INTEGER) AS height
FROM code_table
WHERE code_tp_id = 'MEDIA_SIZE_CODE' AND (code_id IS NULL OR code_id NOT IN ('99', '16')))
)
SELECT m.*, z.width, z.height, z.size_ratio
FROM media m JOIN sizes z ON m.media_size_code IS NOT DISTINCT FROM z.media_size_code

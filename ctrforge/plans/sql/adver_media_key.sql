SELECT DISTINCT l.adver_id, CAST(s.mediasite_no AS VARCHAR) AS mediasite_no,
       l.adver_id || '_' || CAST(s.mediasite_no AS VARCHAR) AS cross_key
FROM ad_log l JOIN media_script s ON l.inventory_id = CAST(s.no AS VARCHAR)
WHERE l.log_type = 'V'

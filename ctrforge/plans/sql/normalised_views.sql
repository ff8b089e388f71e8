WITH batch AS (SELECT date_trunc('hour', max(created_date)) + INTERVAL 1 HOUR AS t FROM ad_log)
SELECT created_date AS log_dttm,
       CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm,
       CAST(hour(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_hh,
       CAST(minute(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_minute,
       inventory_id AS media_script_no, ad_type AS advrts_tp_code,
       CASE WHEN ad_product IN ('mba', 'nor', 'banner', 'mbw') THEN '01'
            WHEN ad_product IN ('sky', 'mbb', 'sky_m') THEN '02'
            WHEN ad_product IN ('ico', 'ico_m') THEN '03'
            WHEN ad_product IN ('scn') THEN '04'
            WHEN ad_product IN ('nct', 'mct') THEN '05'
            WHEN ad_product IN ('pnt', 'mnt') THEN '07' ELSE 'null' END AS advrts_prdt_code,
       CASE WHEN platform IN ('web', 'w', 'W') THEN '01'
            WHEN platform IN ('mobile', 'm', 'M') THEN '02' ELSE 'null' END AS pltfom_tp_code,
       ad_campaign AS site_code, adver_id, product_code AS pcode, remote_ip,
       regexp_extract(browser, '^\s*\{.*?"code":("(?:[^"\\]|\\.)*"|[^,}]*)', 1) AS browser_code,
       freq_log AS freqlog, t_time, kwrd_seq, gender, age, os_code, frame_combi_key, batch.t AS batch_dttm
FROM ad_log, batch
WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''

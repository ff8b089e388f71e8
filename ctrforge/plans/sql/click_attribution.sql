WITH v AS (
  SELECT created_date, inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), c AS (
  SELECT created_date, inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
)
SELECT v.created_date AS log_dttm, v.inventory_id AS media_script_no, v.ad_campaign AS site_code,
       v.remote_ip, c.created_date AS click_dttm,
       CAST(CASE WHEN c.created_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS click_yn
FROM v LEFT JOIN c
  ON v.inventory_id = c.inventory_id AND v.ad_campaign = c.ad_campaign AND v.remote_ip = c.remote_ip
 AND (c.h = v.h OR c.h = v.h + INTERVAL 1 HOUR)

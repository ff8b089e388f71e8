WITH busiest AS (
  SELECT date_trunc('hour', created_date) AS h
  FROM ad_log GROUP BY 1 ORDER BY count(*) DESC, h LIMIT 1
)
SELECT created_date AS click_dttm, inventory_id AS media_script_no, ad_campaign AS site_code, remote_ip
FROM ad_log, busiest
WHERE created_date >= busiest.h AND created_date < busiest.h + INTERVAL 2 HOUR
  AND log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''

WITH v AS (
  SELECT DISTINCT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), c AS (
  SELECT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
)
SELECT c.h AS hour, c.inventory_id, count(*) AS clicks,
       sum(CASE WHEN EXISTS (
             SELECT 1 FROM v WHERE v.inventory_id = c.inventory_id AND v.ad_campaign = c.ad_campaign
               AND v.remote_ip = c.remote_ip AND (v.h = c.h OR v.h = c.h - INTERVAL 1 HOUR))
           THEN 0 ELSE 1 END) AS orphans
FROM c GROUP BY 1, 2

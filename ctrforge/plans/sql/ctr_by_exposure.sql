WITH v AS (
  SELECT row_number() OVER () AS id, auid, ad_campaign, inventory_id, remote_ip, created_date,
         date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), c AS (
  SELECT DISTINCT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
), seen AS (
  SELECT rank() OVER (PARTITION BY auid, ad_campaign ORDER BY created_date) AS exposure,
         CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.inventory_id = v.inventory_id AND c.ad_campaign = v.ad_campaign
                           AND c.remote_ip = v.remote_ip AND (c.h = v.h OR c.h = v.h + INTERVAL 1 HOUR))
              THEN 1 ELSE 0 END AS clicked
  FROM v
)
SELECT exposure, count(*) AS views, CAST(sum(clicked) AS BIGINT) AS clicked_views, sum(clicked) / count(*) AS ctr
FROM seen GROUP BY exposure

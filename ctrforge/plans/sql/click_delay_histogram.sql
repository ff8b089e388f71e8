WITH v AS (
  SELECT created_date, inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), c AS (
  SELECT created_date, inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
), d AS (
  SELECT epoch(c.created_date) - epoch(v.created_date) AS delay
  FROM v JOIN c
    ON v.inventory_id = c.inventory_id AND v.ad_campaign = c.ad_campaign AND v.remote_ip = c.remote_ip
   AND (c.h = v.h OR c.h = v.h + INTERVAL 1 HOUR)
), b AS (
  SELECT CASE WHEN delay < 0 THEN 'before_view' WHEN delay < 60 THEN 'under_1m'
              WHEN delay < 300 THEN 'under_5m' WHEN delay < 3600 THEN 'under_1h'
              WHEN delay < 7200 THEN 'under_2h' ELSE 'later' END AS bucket
  FROM d
)
SELECT bucket, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY bucket

WITH c AS (
  SELECT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
), active AS (
  SELECT h, inventory_id FROM c GROUP BY 1, 2 HAVING count(*) >= 5
), cc AS (
  SELECT inventory_id, ad_campaign, remote_ip, h, count(*) AS n FROM c GROUP BY 1, 2, 3, 4
), k AS (
  SELECT inventory_id, ad_campaign, remote_ip, vh, sum(n) AS k FROM (
    SELECT inventory_id, ad_campaign, remote_ip, h AS vh, n FROM cc
    UNION ALL
    SELECT inventory_id, ad_campaign, remote_ip, h - INTERVAL 1 HOUR AS vh, n FROM cc
  ) GROUP BY 1, 2, 3, 4
), v AS (
  SELECT l.*, date_trunc('hour', l.created_date) AS h
  FROM ad_log l
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), lab AS (
  SELECT v.*, coalesce(k.k, 0) AS k,
         CAST(strftime(v.created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm,
         CAST(hour(v.created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_hh,
         CASE WHEN ad_product IN ('mba', 'nor', 'banner', 'mbw') THEN '01'
              WHEN ad_product IN ('sky', 'mbb', 'sky_m') THEN '02'
              WHEN ad_product IN ('ico', 'ico_m') THEN '03'
              WHEN ad_product IN ('scn') THEN '04'
              WHEN ad_product IN ('nct', 'mct') THEN '05'
              WHEN ad_product IN ('pnt', 'mnt') THEN '07' ELSE 'null' END AS advrts_prdt_code,
         CASE WHEN platform IN ('web', 'w', 'W') THEN '01'
              WHEN platform IN ('mobile', 'm', 'M') THEN '02' ELSE 'null' END AS pltfom_tp_code
  FROM v
  JOIN active a ON a.h = v.h AND a.inventory_id = v.inventory_id
  LEFT JOIN k ON k.inventory_id = v.inventory_id AND k.ad_campaign = v.ad_campaign
             AND k.remote_ip = v.remote_ip AND k.vh = v.h
)
SELECT stats_dttm, inventory_id AS media_script_no, count(*) AS views,
       sum(CASE WHEN k > 0 THEN 1 ELSE 0 END) AS clicked_views,
       sum(greatest(k, 1)) AS rows,
       sum(CASE WHEN k > 0 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM lab GROUP BY 1, 2

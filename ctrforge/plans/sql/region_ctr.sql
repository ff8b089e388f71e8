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
  SELECT v.*, coalesce(k.k, 0) AS k
  FROM v
  JOIN active a ON a.h = v.h AND a.inventory_id = v.inventory_id
  LEFT JOIN k ON k.inventory_id = v.inventory_id AND k.ad_campaign = v.ad_campaign
             AND k.remote_ip = v.remote_ip AND k.vh = v.h
), a AS (
  SELECT DISTINCT remote_ip, regexp_extract(remote_ip, '[0-9]+.[0-9]+.[0-9]+.[0-9]+', 0) AS ip FROM ad_log
), n AS (
  SELECT remote_ip,
         CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
               AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
              THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM a
), pre AS (
  SELECT DISTINCT ip_num // 16777216 AS pa, (ip_num // 65536) % 256 AS pb FROM n
  WHERE ip_num IS NOT NULL AND ((ip_num // 65536) % 256) % 2 = 0
), ranges AS (
  SELECT pa * 16777216 + pb * 65536 AS ip_from, pa * 16777216 + pb * 65536 + 65535 AS ip_to,
         'r' || CAST(pa AS VARCHAR) || '_' || CAST(pb AS VARCHAR) AS region
  FROM pre
), regions AS (
  SELECT n.remote_ip, n.ip_num, r.region FROM n LEFT JOIN ranges r ON n.ip_num BETWEEN r.ip_from AND r.ip_to
)
SELECT g.region, sum(greatest(k, 1)) AS rows, sum(CASE WHEN k > 0 THEN k ELSE 0 END) AS clicks,
       sum(CASE WHEN k > 0 THEN k ELSE 0 END) / sum(greatest(k, 1)) AS ctr
FROM lab LEFT JOIN regions g ON g.remote_ip = lab.remote_ip
GROUP BY 1

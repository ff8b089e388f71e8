WITH a AS (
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
SELECT remote_ip, ip_num, region FROM regions

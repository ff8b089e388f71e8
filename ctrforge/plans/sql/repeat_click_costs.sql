WITH RECURSIVE click AS (
  SELECT auid, ad_campaign, created_date AS clicked_at, cpoint FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
), paid AS (
  SELECT auid, ad_campaign, min(clicked_at) AS clicked_at FROM click GROUP BY auid, ad_campaign
  UNION ALL
  SELECT p.auid, p.ad_campaign, min(c.clicked_at) FROM paid p
  JOIN click c ON c.auid = p.auid AND c.ad_campaign = p.ad_campaign AND c.clicked_at >= p.clicked_at + INTERVAL 24 HOUR
  GROUP BY p.auid, p.ad_campaign
), judged AS (
  SELECT c.*, p.clicked_at IS NOT NULL
         AND row_number() OVER (PARTITION BY c.auid, c.ad_campaign, c.clicked_at ORDER BY cpoint DESC) = 1 AS is_paid
  FROM click c LEFT JOIN paid p ON p.auid = c.auid AND p.ad_campaign = c.ad_campaign AND p.clicked_at = c.clicked_at
)
SELECT CAST(strftime(clicked_at AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm, ad_campaign,
       count(*) AS clicks, count(*) FILTER (NOT is_paid) AS repeats, CAST(sum(cpoint) AS DECIMAL(23, 2)) AS cost,
       CAST(coalesce(sum(cpoint) FILTER (NOT is_paid), 0) AS DECIMAL(23, 2)) AS repeat_cost
FROM judged GROUP BY 1, 2

WITH r AS (
  SELECT CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, log_type,
         unnest([
           CASE WHEN log_type = 'V' AND ad_campaign = '' THEN 'empty_campaign' END,
           CASE WHEN log_type = 'V' AND ad_type = '' THEN 'empty_ad_type' END,
           CASE WHEN log_type = 'V' AND remote_ip = '' THEN 'empty_ip' END,
           CASE WHEN log_type = 'C' AND inventory_id = '' THEN 'empty_inventory' END,
           CASE WHEN log_type = 'C' AND ad_campaign = '' THEN 'empty_campaign' END,
           CASE WHEN log_type = 'C' AND remote_ip = '' THEN 'empty_ip' END,
           CASE WHEN log_type NOT IN ('V', 'C') THEN 'other_log_type' END
         ]) AS reason
  FROM ad_log
)
SELECT day, log_type, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2, 3

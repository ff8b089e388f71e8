SELECT 'billing' AS source, CAST(min(stats_dttm) AS INTEGER) AS first_day, CAST(max(stats_dttm) AS INTEGER) AS last_day
FROM billing_hourly
UNION ALL
SELECT 'log', CAST(strftime(min(created_date) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER),
       CAST(strftime(max(created_date) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER)
FROM ad_log

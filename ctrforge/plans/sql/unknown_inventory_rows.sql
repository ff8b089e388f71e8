SELECT CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE log_type = 'V') AS views, count(*) FILTER (WHERE log_type = 'C') AS clicks,
       count(DISTINCT inventory_id) AS inventories
FROM ad_log
WHERE inventory_id NOT IN (SELECT CAST(no AS VARCHAR) FROM media_script)
GROUP BY 1

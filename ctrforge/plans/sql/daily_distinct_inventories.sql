SELECT DISTINCT CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, inventory_id FROM ad_log

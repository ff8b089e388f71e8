SELECT DISTINCT strftime(created_date AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour_key,
       strftime((created_date AT TIME ZONE 'UTC') + INTERVAL 1 HOUR, '%Y%m%d%H') AS next_key
FROM ad_log

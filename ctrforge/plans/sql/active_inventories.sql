SELECT date_trunc('hour', created_date) AS hour, inventory_id, count(*) AS clicks
FROM ad_log
WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
GROUP BY 1, 2
HAVING count(*) >= 5

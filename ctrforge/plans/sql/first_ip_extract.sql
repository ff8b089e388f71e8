SELECT DISTINCT remote_ip, regexp_extract(remote_ip, '[0-9]+.[0-9]+.[0-9]+.[0-9]+', 0) AS ip
FROM ad_log

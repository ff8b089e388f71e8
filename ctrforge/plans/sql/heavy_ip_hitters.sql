SELECT stats_dttm, rank, remote_ip, views, cookies FROM (
  SELECT stats_dttm, remote_ip, views, cookies,
         CAST(row_number() OVER (PARTITION BY stats_dttm ORDER BY views DESC, remote_ip) AS INTEGER) AS rank
  FROM (
    SELECT CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm,
           remote_ip, count(*) AS views, count(DISTINCT auid) AS cookies
    FROM ad_log
    WHERE log_type = 'V' AND inventory_id <> '' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
    GROUP BY 1, 2
  )
) WHERE rank <= 20

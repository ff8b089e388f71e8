SELECT DISTINCT created_date,
       CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm,
       CAST(hour(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_hh,
       CAST(minute(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_minute
FROM ad_log

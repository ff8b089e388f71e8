SELECT stats_dttm, stats_minute,
       CAST(isodow(d) AS INTEGER) AS week_no,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(d)] AS week,
       CAST(CASE WHEN day(d) <= 9 THEN 1 WHEN day(d) >= 21 THEN 2 ELSE 3 END AS INTEGER) AS month_cate,
       CAST(CASE WHEN stats_minute < 9 THEN 0 WHEN stats_minute < 19 THEN 1 WHEN stats_minute < 29 THEN 2
                 WHEN stats_minute < 39 THEN 3 WHEN stats_minute < 49 THEN 4 WHEN stats_minute < 59 THEN 5 END
            AS INTEGER) AS minute_bins
FROM (
  SELECT DISTINCT CAST(created_date AT TIME ZONE 'Asia/Seoul' AS DATE) AS d,
         CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm,
         CAST(minute(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_minute
  FROM ad_log
)

WITH b AS (
  SELECT CAST(stats_dttm AS INTEGER) AS stats_dttm, CAST(stats_hh AS INTEGER) AS stats_hh, site_code,
         CAST(media_script_no AS VARCHAR) AS media_script_no, sum(click_cnt) AS billing_clicks
  FROM billing_hourly GROUP BY 1, 2, 3, 4
), l AS (
  SELECT CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm,
         CAST(hour(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_hh,
         ad_campaign AS site_code, inventory_id AS media_script_no, count(*) AS log_clicks
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
  GROUP BY 1, 2, 3, 4
)
SELECT coalesce(b.stats_dttm, l.stats_dttm) AS stats_dttm, coalesce(b.stats_hh, l.stats_hh) AS stats_hh,
       coalesce(b.site_code, l.site_code) AS site_code, coalesce(b.media_script_no, l.media_script_no) AS media_script_no,
       CAST(coalesce(b.billing_clicks, 0) AS BIGINT) AS billing_clicks, CAST(coalesce(l.log_clicks, 0) AS BIGINT) AS log_clicks,
       CAST(coalesce(l.log_clicks, 0) - coalesce(b.billing_clicks, 0) AS BIGINT) AS diff
FROM b FULL OUTER JOIN l
  ON b.stats_dttm = l.stats_dttm AND b.stats_hh = l.stats_hh AND b.site_code = l.site_code
 AND b.media_script_no = l.media_script_no

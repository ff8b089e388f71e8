WITH inventory AS (
  SELECT media_script_no, t, count(*) AS n, count(*) FILTER (p.click_yn = 1) AS c
  FROM (SELECT DISTINCT media_script_no, log_dttm AS t FROM labelled_log) q
  JOIN labelled_log p USING (media_script_no)
  WHERE p.log_dttm < t AND p.batch_dttm < t
  GROUP BY media_script_no, t
), campaign AS (
  SELECT site_code, t, count(*) AS n, count(*) FILTER (p.click_yn = 1) AS c
  FROM (SELECT DISTINCT site_code, log_dttm AS t FROM labelled_log) q
  JOIN labelled_log p USING (site_code)
  WHERE p.log_dttm < t AND p.batch_dttm < t
  GROUP BY site_code, t
), pair AS (
  SELECT media_script_no, site_code, t, count(*) AS n, count(*) FILTER (p.click_yn = 1) AS c
  FROM (SELECT DISTINCT media_script_no, site_code, log_dttm AS t FROM labelled_log) q
  JOIN labelled_log p USING (media_script_no, site_code)
  WHERE p.log_dttm < t AND p.batch_dttm < t
  GROUP BY media_script_no, site_code, t
)
SELECT l.log_dttm, l.media_script_no, l.site_code, l.click_yn,
       coalesce(i.n, 0) AS inventory_rows, coalesce(i.c, 0) AS inventory_clicks, i.c / i.n AS inventory_ctr,
       coalesce(s.n, 0) AS campaign_rows, coalesce(s.c, 0) AS campaign_clicks, s.c / s.n AS campaign_ctr,
       coalesce(b.n, 0) AS pair_rows, coalesce(b.c, 0) AS pair_clicks, b.c / b.n AS pair_ctr
FROM labelled_log l
LEFT JOIN inventory i ON i.media_script_no = l.media_script_no AND i.t = l.log_dttm
LEFT JOIN campaign s ON s.site_code = l.site_code AND s.t = l.log_dttm
LEFT JOIN pair b ON b.media_script_no = l.media_script_no AND b.site_code = l.site_code AND b.t = l.log_dttm

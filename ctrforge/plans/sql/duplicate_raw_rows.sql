SELECT day, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated
FROM (
  SELECT CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
  FROM ad_log
  GROUP BY 1, media_id, inventory_id, frame_id, log_type, ad_type, ad_product, ad_campaign, adver_id,
           product_code, cpoint, mpoint, auid, remote_ip, platform, device, browser, created_date,
           freq_log, t_time, kno, kwrd_seq, gender, age, os_code, price, frame_combi_key
)
GROUP BY day

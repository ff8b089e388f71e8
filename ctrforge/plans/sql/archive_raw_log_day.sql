WITH busiest AS (
  SELECT date_trunc('day', date_trunc('hour', created_date)) AS d
  FROM ad_log GROUP BY date_trunc('hour', created_date) ORDER BY count(*) DESC, date_trunc('hour', created_date) LIMIT 1
)
SELECT media_id, inventory_id, frame_id, log_type, ad_type, ad_product, ad_campaign, adver_id,
       product_code, cpoint, mpoint, auid, remote_ip, platform, device, browser, created_date,
       freq_log, t_time, kno, kwrd_seq, gender, age, os_code, price, frame_combi_key
FROM ad_log, busiest
WHERE created_date >= busiest.d AND created_date < busiest.d + INTERVAL 1 DAY

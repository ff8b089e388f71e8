WITH busiest AS (
  SELECT date_trunc('hour', created_date) AS h
  FROM ad_log GROUP BY 1 ORDER BY count(*) DESC, h LIMIT 1
)
SELECT media_id, inventory_id, frame_id, log_type, ad_type, ad_product, ad_campaign, adver_id,
       product_code, cpoint, mpoint, auid, remote_ip, platform, device, browser, created_date,
       freq_log, t_time, kno, kwrd_seq, gender, age, os_code, price, frame_combi_key
FROM ad_log, busiest
WHERE created_date >= busiest.h AND created_date < busiest.h + INTERVAL 1 HOUR

SELECT stats_dttm, stats_hh, pltfom_tp_code, advrts_prdt_code, advrts_tp_code, site_code, itl_tp_code, adver_id,
       media_script_no, tot_eprs_cnt, par_eprs_cnt, click_cnt
FROM billing_hourly
WHERE stats_dttm BETWEEN (SELECT min(stats_dttm) FROM billing_hourly) AND (SELECT max(stats_dttm) FROM billing_hourly)
  AND advrts_prdt_code = '01' AND itl_tp_code = '01' AND advrts_tp_code = '01' AND click_cnt > 0

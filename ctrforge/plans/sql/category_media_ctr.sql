WITH c AS (
  SELECT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
), active AS (
  SELECT h, inventory_id FROM c GROUP BY 1, 2 HAVING count(*) >= 5
), cc AS (
  SELECT inventory_id, ad_campaign, remote_ip, h, count(*) AS n FROM c GROUP BY 1, 2, 3, 4
), k AS (
  SELECT inventory_id, ad_campaign, remote_ip, vh, sum(n) AS k FROM (
    SELECT inventory_id, ad_campaign, remote_ip, h AS vh, n FROM cc
    UNION ALL
    SELECT inventory_id, ad_campaign, remote_ip, h - INTERVAL 1 HOUR AS vh, n FROM cc
  ) GROUP BY 1, 2, 3, 4
), v AS (
  SELECT l.*, date_trunc('hour', l.created_date) AS h
  FROM ad_log l
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), lab AS (
  SELECT v.*, coalesce(k.k, 0) AS k
  FROM v
  JOIN active a ON a.h = v.h AND a.inventory_id = v.inventory_id
  LEFT JOIN k ON k.inventory_id = v.inventory_id AND k.ad_campaign = v.ad_campaign
             AND k.remote_ip = v.remote_ip AND k.vh = v.h
), media AS (SELECT CAST(s.no AS VARCHAR) AS media_script_no, CAST(s.mediasite_no AS VARCHAR) AS mediasite_no,
       s.userid AS media_id, p.script_tp_code, p.media_size_code, s.product_type AS ending_type,
       s.m_bacon_yn, s.advrts_stle_tp_code, CAST(t.scate AS VARCHAR) AS media_cate_info, c.ctgr_nm AS media_cate_name
FROM media_script s
JOIN media_site t ON t.no = s.mediasite_no AND t.scate BETWEEN 1 AND 17
JOIN media_category m ON m.ctgr_sort_no = t.scate
JOIN category_info c ON c.ctgr_seq_new = m.ctgr_seq
JOIN placement p ON p.par_seq = s.no AND p.par_evlt_tp_code = '04'
), adv AS (
  SELECT a.user_id AS adver_id, min([c3.ctgr_seq_new, c2.ctgr_seq_new, c1.ctgr_seq_new]) AS seqs,
         arg_min(c1.ctgr_nm, [c3.ctgr_seq_new, c2.ctgr_seq_new, c1.ctgr_seq_new]) AS ctgr_nm_1
  FROM advertiser_category a
  JOIN category_info c3 ON a.ctgr_seq = c3.ctgr_seq
  JOIN category_info c2 ON c3.hirnk_ctgr_seq = c2.ctgr_seq_new
  JOIN category_info c1 ON c2.hirnk_ctgr_seq = c1.ctgr_seq_new
  WHERE c3.ctgr_dept = 3 AND c2.ctgr_dept = 2 AND c1.ctgr_dept = 1
    AND c3.user_tp_code = '01' AND c2.user_tp_code = '01' AND c1.user_tp_code = '01'
  GROUP BY 1
)
SELECT adv.ctgr_nm_1, media.media_cate_name, sum(greatest(k, 1)) AS rows,
       sum(CASE WHEN k > 0 THEN k ELSE 0 END) AS clicks,
       sum(CASE WHEN k > 0 THEN k ELSE 0 END) / sum(greatest(k, 1)) AS ctr
FROM lab JOIN media ON media.media_script_no = lab.inventory_id
JOIN adv ON adv.adver_id = lab.adver_id
GROUP BY 1, 2

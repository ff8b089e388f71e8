SELECT a.user_id AS adver_id, c3.ctgr_seq_new AS ctgr_seq_3, c3.ctgr_nm AS ctgr_nm_3,
       c2.ctgr_seq_new AS ctgr_seq_2, c2.ctgr_nm AS ctgr_nm_2, c1.ctgr_seq_new AS ctgr_seq_1, c1.ctgr_nm AS ctgr_nm_1
FROM advertiser_category a
JOIN category_info c3 ON a.ctgr_seq = c3.ctgr_seq
JOIN category_info c2 ON c3.hirnk_ctgr_seq = c2.ctgr_seq_new
JOIN category_info c1 ON c2.hirnk_ctgr_seq = c1.ctgr_seq_new
WHERE c3.ctgr_dept = 3 AND c2.ctgr_dept = 2 AND c1.ctgr_dept = 1
  AND c3.user_tp_code = '01' AND c2.user_tp_code = '01' AND c1.user_tp_code = '01'

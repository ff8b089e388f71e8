SELECT p.adver_id, p.product_code AS pcode, p.adver_cate_no AS product_cate_no,
       s.first_cate, s.second_cate, s.third_cate
FROM product_category p JOIN standard_category s ON s.no = p.adver_cate_no

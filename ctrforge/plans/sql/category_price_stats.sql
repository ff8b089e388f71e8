SELECT s.first_cate, s.second_cate, count(*) AS products, count(DISTINCT p.adver_id) AS advertisers,
       min(d.price) AS min_price, max(d.price) AS max_price, avg(d.price) AS avg_price
FROM product_category p
JOIN standard_category s ON s.no = p.adver_cate_no
JOIN shop_data d ON d.userid IS NOT DISTINCT FROM p.adver_id AND d.pcode IS NOT DISTINCT FROM p.product_code
GROUP BY 1, 2

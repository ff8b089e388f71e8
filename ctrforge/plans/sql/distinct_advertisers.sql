SELECT DISTINCT adver_id FROM product_category

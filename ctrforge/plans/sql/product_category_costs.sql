WITH category AS (
  SELECT DISTINCT p.adver_id, p.product_code, s.first_cate, s.second_cate
  FROM product_category p JOIN standard_category s ON s.no = p.adver_cate_no
), valid AS (
  SELECT created_date, adver_id, product_code, cpoint, log_type = 'C' AS click
  FROM ad_log
  WHERE ad_campaign <> '' AND remote_ip <> ''
    AND ((log_type = 'V' AND ad_type <> '') OR (log_type = 'C' AND inventory_id <> ''))
)
SELECT CAST(strftime(created_date AT TIME ZONE 'Asia/Seoul', '%Y%m%d') AS INTEGER) AS stats_dttm, first_cate, second_cate,
       count(*) FILTER (NOT click) AS views, count(*) FILTER (click) AS clicks,
       CAST(coalesce(sum(cpoint) FILTER (click), 0) AS DECIMAL(23, 2)) AS cost,
       count(*) FILTER (click) / nullif(count(*) FILTER (NOT click), 0) AS ctr,
       CAST(sum(cpoint) FILTER (click) AS DOUBLE) / nullif(count(*) FILTER (click), 0) AS cost_per_click
FROM valid LEFT JOIN category USING (adver_id, product_code)
GROUP BY 1, 2, 3

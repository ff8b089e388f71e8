WITH c AS (
  SELECT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'C' AND inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''
), ranked AS (
  SELECT h, inventory_id, clicks,
         row_number() OVER (PARTITION BY h ORDER BY clicks DESC, inventory_id) AS rank
  FROM (SELECT h, inventory_id, count(*) AS clicks FROM c GROUP BY 1, 2 HAVING count(*) >= 5)
), v AS (
  SELECT inventory_id, ad_campaign, remote_ip, date_trunc('hour', created_date) AS h
  FROM ad_log
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> ''
), per_view AS (
  SELECT v.h, v.inventory_id,
         (SELECT count(*) FROM c WHERE c.inventory_id = v.inventory_id AND c.ad_campaign = v.ad_campaign
            AND c.remote_ip = v.remote_ip AND (c.h = v.h OR c.h = v.h + INTERVAL 1 HOUR)) AS k
  FROM v JOIN ranked r ON r.h = v.h AND r.inventory_id = v.inventory_id
), rows_per AS (
  SELECT r.h, r.inventory_id, r.rank, coalesce(sum(greatest(p.k, 1)), 0) AS rows
  FROM ranked r LEFT JOIN per_view p ON p.h = r.h AND p.inventory_id = r.inventory_id
  GROUP BY 1, 2, 3
), budget AS (
  SELECT h, inventory_id, rank, rows,
         coalesce(sum(rows) OVER (PARTITION BY h ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before
  FROM rows_per
)
SELECT h AS hour, inventory_id, CAST(rank AS INTEGER) AS rank, CAST(rows AS BIGINT) AS rows,
       CAST(rows_before AS BIGINT) AS rows_before
FROM budget WHERE rows_before < 2000000

WITH v AS (
  SELECT CAST(created_date AT TIME ZONE 'Asia/Seoul' AS DATE) AS d,
         CAST(hour(created_date AT TIME ZONE 'Asia/Seoul') AS INTEGER) AS stats_hh,
         CASE WHEN platform IN ('web', 'w', 'W') THEN '01'
              WHEN platform IN ('mobile', 'm', 'M') THEN '02' ELSE 'null' END AS pltfom_tp_code
  FROM ad_log WHERE log_type = 'V'
), c AS (
  SELECT CAST(CASE WHEN day(d) <= 9 THEN 1 WHEN day(d) >= 21 THEN 2 ELSE 3 END AS INTEGER) AS month_cate,
         ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(d)] AS week, stats_hh, pltfom_tp_code
  FROM v
)
SELECT month_cate, week, stats_hh, pltfom_tp_code,
       list_concat(
         [CASE WHEN month_cate = m THEN 1.0 ELSE 0.0 END FOR m IN [1, 2, 3]],
         [CASE WHEN week = w THEN 1.0 ELSE 0.0 END FOR w IN ['Fri', 'Mon', 'Sat', 'Sun', 'Thu', 'Tue', 'Wed']],
         [CASE WHEN stats_hh = h THEN 1.0 ELSE 0.0 END FOR h IN range(24)],
         [CASE WHEN pltfom_tp_code = p THEN 1.0 ELSE 0.0 END FOR p IN ['01', '02']]
       )::DOUBLE[] AS one_hot
FROM c

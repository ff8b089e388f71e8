SELECT DISTINCT platform,
       CASE WHEN platform IN ('web', 'w', 'W') THEN '01'
            WHEN platform IN ('mobile', 'm', 'M') THEN '02' ELSE 'null' END AS code
FROM ad_log

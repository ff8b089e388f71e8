SELECT DISTINCT ad_product,
       CASE WHEN ad_product IN ('mba', 'nor', 'banner', 'mbw') THEN '01'
            WHEN ad_product IN ('sky', 'mbb', 'sky_m') THEN '02'
            WHEN ad_product IN ('ico', 'ico_m') THEN '03'
            WHEN ad_product IN ('scn') THEN '04'
            WHEN ad_product IN ('nct', 'mct') THEN '05'
            WHEN ad_product IN ('pnt', 'mnt') THEN '07' ELSE 'null' END AS code
FROM ad_log

WITH seen AS (
  SELECT DISTINCT adver_id, auid FROM ad_log
  WHERE log_type = 'V' AND ad_campaign <> '' AND ad_type <> '' AND remote_ip <> '' AND adver_id <> '' AND auid <> ''
), audience AS (
  SELECT adver_id, count(*) AS cookies FROM seen GROUP BY adver_id
), shared AS (
  SELECT a.adver_id AS adver_a, b.adver_id AS adver_b, count(*) AS cookies
  FROM seen a JOIN seen b ON a.auid = b.auid AND a.adver_id < b.adver_id
  GROUP BY a.adver_id, b.adver_id
)
SELECT adver_a, adver_b, a.cookies AS cookies_a, b.cookies AS cookies_b, s.cookies AS shared_cookies,
       s.cookies / least(a.cookies, b.cookies) AS overlap
FROM shared s JOIN audience a ON a.adver_id = adver_a JOIN audience b ON b.adver_id = adver_b

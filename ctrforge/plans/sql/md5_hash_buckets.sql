WITH w AS (
  SELECT value, dim, md5(value) AS h
  FROM (SELECT DISTINCT adver_id AS value FROM ad_log), (SELECT unnest([20, 25, 100]) AS dim)
)
SELECT value, dim,
       CAST((((((CAST(('0x' || substr(h, 1, 8)) AS BIGINT) % dim) * 4294967296
               + CAST(('0x' || substr(h, 9, 8)) AS BIGINT)) % dim) * 4294967296
               + CAST(('0x' || substr(h, 17, 8)) AS BIGINT)) % dim * 4294967296
               + CAST(('0x' || substr(h, 25, 8)) AS BIGINT)) % dim AS INTEGER) AS bucket
FROM w

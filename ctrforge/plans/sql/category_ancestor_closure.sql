WITH RECURSIVE links AS (
  SELECT DISTINCT c.ctgr_seq AS node_seq, p.ctgr_seq AS ancestor_seq
  FROM category_info c JOIN category_info p ON p.ctgr_seq_new = c.hirnk_ctgr_seq
), walk(node_seq, ancestor_seq, distance) AS (
  SELECT node_seq, ancestor_seq, 1 FROM links
  UNION
  SELECT w.node_seq, l.ancestor_seq, w.distance + 1
  FROM walk w JOIN links l ON l.node_seq = w.ancestor_seq
  WHERE w.distance < (SELECT count(*) FROM category_info)
)
SELECT node_seq, ancestor_seq, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2

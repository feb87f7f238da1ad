WITH RECURSIVE e AS (
  SELECT party_id AS a, child_party_id AS b FROM party_rltd
  WHERE party_rltd_rsn_cd = 12 AND party_rltd_start_dt <= DATE '2024-06-30' AND party_rltd_end_dt > DATE '2024-06-30'
),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT a, a FROM e UNION SELECT b, b FROM e),
reach(node, other) AS (
  SELECT a, b FROM u
  UNION
  SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other
),
g AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS party_id, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS group_size FROM g

WITH {staged}, nfeed AS (
  SELECT CASE WHEN strpos(kod, '-') = 4 THEN replace(kod, '-', '')
              WHEN strpos(kod, '-') IN (10, 11) THEN split_part(kod, '-', 1) ELSE kod END AS kod, feed_cd, dt
  FROM feed),
canc_b AS (
  SELECT coalesce(s.canceled_dt, p.dt, k.dt, g.dt) AS canceled_dt
  FROM staged s
  LEFT JOIN (SELECT kod, dt FROM nfeed WHERE feed_cd = 'PZP') p ON p.kod = s.cont_acct
  LEFT JOIN (SELECT kod, dt FROM nfeed WHERE feed_cd = 'CAKAREN') k ON k.kod = s.cont_acct
  LEFT JOIN (SELECT kod, dt FROM nfeed WHERE feed_cd = 'REGISTER') g ON g.kod = s.cont_acct),
a AS (SELECT count(*) AS n, count(canceled_dt) AS f FROM canc),
b AS (SELECT count(*) AS n, count(canceled_dt) AS f FROM canc_b)
SELECT a.n::BIGINT AS rows_a, a.f::BIGINT AS filled_a, b.n::BIGINT AS rows_b, b.f::BIGINT AS filled_b,
       (b.f - a.f)::BIGINT AS gain
FROM a, b

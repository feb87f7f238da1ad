WITH {staged}, fk AS (
  SELECT kod_cislo_zmluvy AS k,
         count(*) FILTER (WHERE feed_cd = 'PZP') AS p,
         count(*) FILTER (WHERE feed_cd = 'CAKAREN') AS c,
         count(*) FILTER (WHERE feed_cd = 'REGISTER') AS r
  FROM cancel_feed GROUP BY kod_cislo_zmluvy),
s AS (
  SELECT st.cont_acct, greatest(coalesce(fk.p, 0), 1) AS fp, greatest(coalesce(fk.c, 0), 1) AS fc,
         greatest(coalesce(fk.r, 0), 1) AS fr, coalesce(fk.p, 0) AS p, coalesce(fk.c, 0) AS c, coalesce(fk.r, 0) AS r
  FROM staged st LEFT JOIN fk ON fk.k = st.cont_acct)
SELECT 0 AS step, 'staged' AS feed, count(*)::BIGINT AS n_rows, 0::BIGINT AS matched_keys FROM s
UNION ALL SELECT 1, 'PZP', sum(fp)::BIGINT, count(DISTINCT CASE WHEN p > 0 THEN cont_acct END)::BIGINT FROM s
UNION ALL SELECT 2, 'CAKAREN', sum(fp * fc)::BIGINT, count(DISTINCT CASE WHEN c > 0 THEN cont_acct END)::BIGINT FROM s
UNION ALL SELECT 3, 'REGISTER', sum(fp * fc * fr)::BIGINT, count(DISTINCT CASE WHEN r > 0 THEN cont_acct END)::BIGINT FROM s

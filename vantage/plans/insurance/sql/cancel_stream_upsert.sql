WITH r AS (
  SELECT kod_cislo_zmluvy, feed_cd, load_ts,
         CASE WHEN regexp_full_match(d_storna, '[0-9]{8}') THEN try_strptime(d_storna, '%Y%m%d')::DATE END AS dt
  FROM cancel_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kod_cislo_zmluvy, feed_cd ORDER BY load_ts DESC, dt DESC) AS rn
  FROM r WHERE dt IS NOT NULL)
SELECT kod_cislo_zmluvy, feed_cd, dt AS canceled_dt, load_ts AS last_load_ts FROM ranked WHERE rn = 1

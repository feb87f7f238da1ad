WITH r AS (
  SELECT CASE WHEN regexp_full_match(dat_hlasenia_pu, '[0-9]{8}') THEN try_strptime(dat_hlasenia_pu, '%Y%m%d')::DATE END AS rep,
         load_ts
  FROM claim_feed),
g AS (
  SELECT (year(rep) * 100 + month(rep))::INT AS report_month, count(*) AS n_rows,
         count(*) FILTER (WHERE load_ts >= (rep + INTERVAL 31 DAY)::TIMESTAMP) AS n_late
  FROM r WHERE rep IS NOT NULL GROUP BY 1)
SELECT report_month, n_rows::BIGINT AS n_rows, n_late::BIGINT AS n_late, n_late::DOUBLE / n_rows::DOUBLE AS late_share FROM g

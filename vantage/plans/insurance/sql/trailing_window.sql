WITH r AS (
  SELECT cpz, CASE WHEN regexp_full_match(dat_hlasenia_pu, '[0-9]{8}') THEN try_strptime(dat_hlasenia_pu, '%Y%m%d')::DATE END AS reported_dt
  FROM claim_feed)
SELECT cpz, reported_dt,
       CASE WHEN reported_dt > DATE '2024-05-31' AND reported_dt <= DATE '2024-06-30' THEN 1 ELSE 0 END AS in_left_open,
       CASE WHEN reported_dt >= DATE '2024-05-31' AND reported_dt <= DATE '2024-06-30' THEN 1 ELSE 0 END AS in_closed,
       CASE WHEN reported_dt > DATE '2024-05-31' AND reported_dt < DATE '2024-06-30' THEN 1 ELSE 0 END AS in_both_open
FROM r WHERE reported_dt IS NOT NULL

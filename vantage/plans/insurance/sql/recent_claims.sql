WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(d_vzniku_pu, '[0-9]{8}') THEN try_strptime(d_vzniku_pu, '%Y%m%d')::DATE END AS occurred_dt,
         CASE WHEN regexp_full_match(dat_hlasenia_pu, '[0-9]{8}') THEN try_strptime(dat_hlasenia_pu, '%Y%m%d')::DATE END AS reported_dt,
         CASE WHEN regexp_full_match(d_revidacie, '[0-9]{8}') THEN try_strptime(d_revidacie, '%Y%m%d')::DATE END AS reviewed_dt
  FROM claim_feed)
SELECT * FROM p
WHERE occurred_dt > DATE '2024-05-31' AND occurred_dt <= DATE '2024-06-30'
  AND reviewed_dt > DATE '2024-05-31' AND reviewed_dt <= DATE '2024-06-30'

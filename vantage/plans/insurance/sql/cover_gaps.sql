WITH policy AS (
  SELECT cont_id, cont_acct FROM cont WHERE src_syst_cd = 790
    AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))),
days AS (SELECT unnest(generate_series(DATE '2000-01-01', DATE '{D}', INTERVAL 1 DAY))::DATE AS day),
holder AS (
  SELECT DISTINCT r.party_id AS customerid, h.cont_id, h.party_cont_start_dt AS since, h.party_cont_end_dt AS until
  FROM party p JOIN party_rltd r ON r.child_party_id = p.party_id AND r.party_rltd_rsn_cd = 4
   AND r.party_rltd_start_dt <= DATE '{D}' AND r.party_rltd_end_dt > DATE '{D}'
  JOIN party_cont h ON h.party_id = p.party_id AND h.party_role_cd = 168
  WHERE p.src_syst_cd = 790 AND h.cont_id IN (SELECT cont_id FROM policy)),
covered AS (
  SELECT DISTINCT customerid, day
  FROM holder h JOIN cont_gen g USING (cont_id) JOIN days ON since <= day AND until > day
   AND cont_gen_start_dt <= day AND cont_gen_end_dt > day AND cont_gen_open_dt <= day
       AND (cont_gen_matur_dt IS NULL OR cont_gen_matur_dt > day)
       AND NOT (coalesce(cont_stat_type_ds, 'Storno pojistky') = 'Storno pojistky' AND cont_stat_start_dt <= day)),
steps AS (SELECT customerid, day, lead(day) OVER (PARTITION BY customerid ORDER BY day) AS next FROM covered)
SELECT customerid, day + 1 AS gap_start, next AS return_dt, (coalesce(next, DATE '{D}' + 1) - day - 1)::INT AS gap_days
FROM steps WHERE coalesce(next, DATE '{D}' + 1) > day + 1

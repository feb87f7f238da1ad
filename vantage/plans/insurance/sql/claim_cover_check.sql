WITH policy AS (
  SELECT cont_id, cont_acct FROM cont WHERE src_syst_cd = 790
    AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))),
stored AS (
  SELECT p.cont_id, coalesce(n.number, p.cont_acct) AS number
  FROM policy p LEFT JOIN (
    SELECT r.cont_id, c.cont_acct AS number FROM cont_rltd r JOIN cont c ON c.cont_id = r.child_cont_id
    WHERE r.etl_src_syst_cd = 790 AND r.cont_rltd_rsn_cd = 71 AND c.src_syst_cd = 790) n ON n.cont_id = p.cont_id),
numbers AS (
  SELECT DISTINCT cont_id, CASE strpos(number, '-') WHEN 4 THEN replace(number, '-', '')
                       WHEN 10 THEN left(number, 9) WHEN 11 THEN left(number, 10) ELSE number END AS cpz
  FROM stored),
claims AS (
  SELECT cpz, try_strptime(d_vzniku_pu, '%Y%m%d')::DATE AS occurred_dt, coalesce(sum(plnenie), 0)::DECIMAL(28,2) AS payout
  FROM (SELECT DISTINCT * FROM claim_feed WHERE regexp_full_match(d_vzniku_pu, '[0-9]{8}')) c
  WHERE try_strptime(d_vzniku_pu, '%Y%m%d') IS NOT NULL GROUP BY ALL),
cover AS (
  SELECT c.cpz, c.occurred_dt, g.cont_id, g.cont_gen_start_dt, g.prod_id,
         row_number() OVER (PARTITION BY c.cpz, c.occurred_dt
                            ORDER BY cont_gen_start_dt DESC, g.cont_id DESC, g.prod_id DESC) AS nr
  FROM claims c JOIN numbers n USING (cpz) JOIN cont_gen g ON g.cont_id = n.cont_id
   AND cont_gen_start_dt <= occurred_dt AND cont_gen_end_dt > occurred_dt AND cont_gen_open_dt <= occurred_dt
       AND (cont_gen_matur_dt IS NULL OR cont_gen_matur_dt > occurred_dt)
       AND NOT (coalesce(cont_stat_type_ds, 'Storno pojistky') = 'Storno pojistky' AND cont_stat_start_dt <= occurred_dt))
SELECT cpz, occurred_dt, payout,
       CASE WHEN v.cont_id IS NOT NULL THEN 'covered'
            WHEN cpz IN (SELECT cpz FROM numbers WHERE cpz IS NOT NULL) THEN 'not covered' ELSE 'unknown' END AS outcome,
       v.cont_id, v.cont_gen_start_dt, v.prod_id
FROM claims LEFT JOIN (SELECT * FROM cover WHERE nr = 1) v USING (cpz, occurred_dt)

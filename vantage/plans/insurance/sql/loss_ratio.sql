WITH ends AS (SELECT y AS year, make_date(y, 12, 31) AS e FROM range(2021, 2025) t(y)),
policy AS (
  SELECT cont_id, cont_acct FROM cont WHERE src_syst_cd = 790
    AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))),
held AS (
  SELECT v.year, v.cont_id,
         CASE WHEN lvl4_category = 3213 THEN 'card_travel'
              WHEN lvl3_category = 3210 AND lvl4_category IS NULL THEN 'travel'
              WHEN lvl3_category = 3220 THEN 'mtpl' WHEN lvl3_category = 3230 THEN 'casco'
              WHEN lvl3_category = 3240 THEN 'accident_vehicle' WHEN lvl3_category = 3250 THEN 'household_property'
              WHEN lvl3_category = 3270 THEN 'business_risk' WHEN lvl3_category = 3110 THEN 'risk_life'
              WHEN lvl3_category = 3130 THEN 'invest_life' WHEN lvl3_category = 3120 THEN 'reg_expenses' END AS product_line
  FROM (SELECT year, g.cont_id, max(prod_id) AS prod_id
        FROM cont_gen g JOIN ends ON cont_gen_start_dt <= e AND cont_gen_end_dt > e
        WHERE g.cont_id IN (SELECT cont_id FROM policy) GROUP BY year, g.cont_id) v
  JOIN prod_category USING (prod_id)),
premiums AS (
  SELECT year, cont_id, max(cont_val_am) AS premium
  FROM cont_val JOIN ends ON cont_val_start_dt <= e AND cont_val_end_dt > e
  WHERE meas_cd = 30655 GROUP BY year, cont_id),
stored AS (
  SELECT p.cont_id, coalesce(n.number, p.cont_acct) AS number
  FROM policy p LEFT JOIN (
    SELECT r.cont_id, c.cont_acct AS number FROM cont_rltd r JOIN cont c ON c.cont_id = r.child_cont_id
    WHERE r.etl_src_syst_cd = 790 AND r.cont_rltd_rsn_cd = 71 AND c.src_syst_cd = 790) n ON n.cont_id = p.cont_id),
numbers AS (
  SELECT cont_id, CASE strpos(number, '-') WHEN 4 THEN replace(number, '-', '')
                       WHEN 10 THEN left(number, 9) WHEN 11 THEN left(number, 10) ELSE number END AS number
  FROM stored),
claims AS (
  SELECT row_number() OVER () AS claim, cpz, plnenie, year(try_strptime(d_vzniku_pu, '%Y%m%d')) AS year
  FROM (SELECT DISTINCT * FROM claim_feed WHERE regexp_full_match(d_vzniku_pu, '[0-9]{8}')) d),
payouts AS (
  SELECT year, product_line, sum(plnenie) AS payout
  FROM (SELECT DISTINCT h.year, h.product_line, c.claim, c.plnenie
        FROM held h JOIN numbers n USING (cont_id) JOIN claims c ON c.cpz = n.number AND c.year = h.year) x
  GROUP BY year, product_line),
portfolio AS (
  SELECT year, product_line, count(DISTINCT cont_id) AS n_contracts, coalesce(sum(premium), 0)::DECIMAL(28,2) AS premium
  FROM held LEFT JOIN premiums USING (year, cont_id) WHERE product_line IS NOT NULL GROUP BY year, product_line)
SELECT year::INT AS year, product_line, n_contracts, premium, coalesce(payout, 0)::DECIMAL(28,2) AS payout,
       coalesce(payout, 0)::DOUBLE / nullif(premium, 0)::DOUBLE AS loss_ratio
FROM portfolio LEFT JOIN payouts USING (year, product_line)

WITH policy AS (
  SELECT cont_id, cont_acct FROM cont WHERE src_syst_cd = 790
    AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))),
lines AS (
  SELECT prod_id,
         CASE WHEN lvl4_category = 3213 THEN 'card_travel'
              WHEN lvl3_category = 3210 AND lvl4_category IS NULL THEN 'travel'
              WHEN lvl3_category = 3220 THEN 'mtpl' WHEN lvl3_category = 3230 THEN 'casco'
              WHEN lvl3_category = 3240 THEN 'accident_vehicle' WHEN lvl3_category = 3250 THEN 'household_property'
              WHEN lvl3_category = 3270 THEN 'business_risk' WHEN lvl3_category = 3110 THEN 'risk_life'
              WHEN lvl3_category = 3130 THEN 'invest_life' WHEN lvl3_category = 3120 THEN 'reg_expenses' END AS product_line
  FROM prod_category),
days AS (SELECT unnest(generate_series(DATE '2012-01-01', DATE '{D}', INTERVAL 1 DAY))::DATE AS day),
covered AS (
  SELECT cont_id, day, max(prod_id) AS prod_id
  FROM cont_gen JOIN days ON cont_gen_start_dt <= day AND cont_gen_end_dt > day AND cont_gen_open_dt <= day
       AND (cont_gen_matur_dt IS NULL OR cont_gen_matur_dt > day)
       AND NOT (coalesce(cont_stat_type_ds, 'Storno pojistky') = 'Storno pojistky' AND cont_stat_start_dt <= day)
  WHERE cont_id IN (SELECT cont_id FROM policy) GROUP BY cont_id, day),
price AS (
  SELECT v.cont_id, day, max(cont_val_am) AS premium
  FROM cont_val v JOIN days ON cont_val_start_dt <= day AND cont_val_end_dt > day
  WHERE meas_cd = 30655 GROUP BY v.cont_id, day)
SELECT (year(day) * 100 + month(day))::INT AS month_id, product_line, count(DISTINCT cont_id) AS n_contracts,
       count(*) AS contract_days,
       sum(coalesce(premium, 0)::DOUBLE / (make_date(year(day) + 1, 1, 1) - make_date(year(day), 1, 1))) AS earned_premium
FROM covered JOIN lines USING (prod_id) LEFT JOIN price USING (cont_id, day)
WHERE product_line IS NOT NULL GROUP BY ALL

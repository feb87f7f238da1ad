WITH cal AS (
  SELECT month_id, last_day(make_date(month_id // 100, month_id % 100, 1)) AS e
  FROM (SELECT DISTINCT month_id FROM client_base) m),
elig AS (
  SELECT cont_id FROM cont WHERE src_syst_cd = 790
    AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))),
ver AS (
  SELECT cal.month_id, g.cont_id, max(g.prod_id) AS prod_id
  FROM cont_gen g JOIN elig USING (cont_id)
  JOIN cal ON g.cont_gen_start_dt <= cal.e AND g.cont_gen_end_dt > cal.e
  GROUP BY cal.month_id, g.cont_id),
lines AS (
  SELECT prod_id,
         CASE WHEN lvl4_category = 3213 THEN 'card_travel'
              WHEN lvl3_category = 3210 AND lvl4_category IS NULL THEN 'travel'
              WHEN lvl3_category = 3220 THEN 'mtpl' WHEN lvl3_category = 3230 THEN 'casco'
              WHEN lvl3_category = 3240 THEN 'accident_vehicle' WHEN lvl3_category = 3250 THEN 'household_property'
              WHEN lvl3_category = 3270 THEN 'business_risk' WHEN lvl3_category = 3110 THEN 'risk_life'
              WHEN lvl3_category = 3130 THEN 'invest_life' WHEN lvl3_category = 3120 THEN 'reg_expenses' END AS product_line
  FROM prod_category),
prem AS (
  SELECT cal.month_id, v.cont_id, max(v.cont_val_am) AS premium
  FROM cont_val v JOIN elig USING (cont_id)
  JOIN cal ON v.cont_val_start_dt <= cal.e AND v.cont_val_end_dt > cal.e
  WHERE v.meas_cd = 30655 GROUP BY cal.month_id, v.cont_id)
SELECT ver.month_id, l.product_line, count(*)::BIGINT AS n_contracts,
       coalesce(sum(p.premium), 0)::DECIMAL(28,2) AS premium
FROM ver JOIN lines l ON l.prod_id = ver.prod_id AND l.product_line IS NOT NULL
LEFT JOIN prem p ON p.month_id = ver.month_id AND p.cont_id = ver.cont_id
GROUP BY ver.month_id, l.product_line

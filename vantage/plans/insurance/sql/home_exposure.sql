WITH {staged},
home AS (SELECT * FROM policy_detail WHERE detail_cd = 'HOME'),
kept AS (
  SELECT DISTINCT cont_id, cont_acct AS cpz FROM staged
  WHERE active = 1 AND start_dt <= DATE '{D}' AND end_dt > DATE '{D}' AND (canceled_dt IS NULL OR canceled_dt > DATE '{D}')
    AND cont_acct IN (SELECT cpz FROM home)),
places AS (
  SELECT DISTINCT z.zip, m.nazov_oblasti AS region
  FROM code_list z JOIN code_list m ON m.list_cd = 'MUNICIPALITY' AND m.kod_obce = z.code_municipality
  WHERE z.list_cd = 'ZIP' AND m.nazov_oblasti IS NOT NULL),
groups AS (
  SELECT p.region, h.house_ins_type, h.cpz, max(CASE WHEN h.flg_liability = 1 THEN 1 ELSE 0 END) AS liable
  FROM home h LEFT JOIN places p ON p.zip = h.region_ins_reality
  WHERE h.cpz IN (SELECT cpz FROM kept) GROUP BY ALL)
SELECT region, house_ins_type::INT AS house_ins_type, count(*)::BIGINT AS n_policies, sum(liable)::BIGINT AS n_liability,
  coalesce(sum((SELECT sum(m2) FROM policy_detail a WHERE a.detail_cd = 'AREA' AND a.cpz = g.cpz)), 0)::DECIMAL(28,2) AS area_m2,
  coalesce(sum((SELECT sum(prem) FROM kept k JOIN meas USING (cont_id) WHERE k.cpz = g.cpz)), 0)::DECIMAL(28,2) AS premium,
  coalesce(sum((SELECT sum(plnenie) FROM (SELECT DISTINCT * FROM claim_feed) c WHERE c.cpz = g.cpz
    AND regexp_full_match(d_vzniku_pu, '[0-9]{8}')
    AND try_strptime(d_vzniku_pu, '%Y%m%d') BETWEEN DATE '2023-07-01' AND DATE '{D}')), 0)::DECIMAL(28,2) AS payout
FROM groups g GROUP BY region, house_ins_type

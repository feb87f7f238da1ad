WITH policy AS (
  SELECT cont_id, cont_acct FROM cont WHERE src_syst_cd = 790
    AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))),
stored AS (
  SELECT coalesce(n.number, p.cont_acct) AS number
  FROM policy p LEFT JOIN (
    SELECT r.cont_id, c.cont_acct AS number FROM cont_rltd r JOIN cont c ON c.cont_id = r.child_cont_id
    WHERE r.etl_src_syst_cd = 790 AND r.cont_rltd_rsn_cd = 71 AND c.src_syst_cd = 790) n ON n.cont_id = p.cont_id),
known AS (
  SELECT DISTINCT CASE strpos(number, '-') WHEN 4 THEN replace(number, '-', '')
                       WHEN 10 THEN left(number, 9) WHEN 11 THEN left(number, 10) ELSE number END AS cont_acct
  FROM stored WHERE number IS NOT NULL),
lost AS (
  SELECT feed_number, count(*) AS n_rows
  FROM (SELECT cpz AS feed_number FROM claim_feed UNION ALL SELECT cpz FROM policy_detail
        UNION ALL SELECT kod_cislo_zmluvy FROM cancel_feed) f
  WHERE feed_number NOT IN (SELECT cont_acct FROM known) GROUP BY feed_number),
zeros AS (SELECT feed_number, cont_acct FROM lost JOIN known ON ltrim(feed_number, '0') = ltrim(cont_acct, '0')),
found AS (
  SELECT *, 'zeros' AS difference FROM zeros
  UNION ALL
  SELECT feed_number, cont_acct, 'character' FROM lost, known
  WHERE feed_number NOT IN (SELECT feed_number FROM zeros) AND levenshtein(feed_number, cont_acct) = 1)
SELECT feed_number, cont_acct, difference,
       count(cont_acct) OVER (PARTITION BY feed_number) AS n_candidates, n_rows
FROM lost LEFT JOIN found USING (feed_number)

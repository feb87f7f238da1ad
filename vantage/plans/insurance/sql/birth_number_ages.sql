WITH p AS (
  SELECT party_id, party_indiv_rc,
         CASE WHEN regexp_full_match(substr(party_indiv_rc, 1, 2), '[0-9]{2}')
              THEN 2024 - (CASE WHEN substr(party_indiv_rc, 1, 2)::INT > 24 THEN 1900 ELSE 2000 END
                           + substr(party_indiv_rc, 1, 2)::INT) END AS age,
         length(party_indiv_rc) = 10 AS len10
  FROM party_indiv
  WHERE party_indiv_start_dt <= DATE '2024-06-30' AND party_indiv_end_dt > DATE '2024-06-30'
    AND party_indiv_close_dt > DATE '2024-06-30' AND party_indiv_rc IS NOT NULL)
SELECT party_id, party_indiv_rc, age::INT AS age,
       CASE WHEN len10 AND age < 18 THEN 1 ELSE 0 END AS child,
       CASE WHEN len10 AND age < 13 THEN 1 ELSE 0 END AS small_child,
       CASE WHEN len10 AND age >= 13 AND age < 18 THEN 1 ELSE 0 END AS teen,
       CASE WHEN age > 65 THEN 1 ELSE 0 END AS senior
FROM p

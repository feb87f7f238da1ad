WITH c AS (
  SELECT pi.party_indiv_rc, r.party_id AS customerid, p.src_syst_cd, pi.party_indiv_start_dt
  FROM party p
  JOIN party_indiv pi ON pi.party_id = p.party_id AND pi.party_indiv_start_dt <= DATE '2024-06-30'
       AND pi.party_indiv_end_dt > DATE '2024-06-30' AND pi.party_indiv_close_dt > DATE '2024-06-30'
  JOIN party_rltd r ON r.child_party_id = p.party_id AND r.party_rltd_rsn_cd = 4
       AND r.party_rltd_start_dt <= DATE '2024-06-30' AND r.party_rltd_end_dt > DATE '2024-06-30'
  WHERE p.party_subtp_cd = 0)
SELECT party_indiv_rc, customerid FROM (
  SELECT *, row_number() OVER (PARTITION BY party_indiv_rc
         ORDER BY src_syst_cd ASC NULLS FIRST, party_indiv_start_dt DESC NULLS LAST, customerid ASC NULLS FIRST) AS rn
  FROM c) WHERE rn = 1

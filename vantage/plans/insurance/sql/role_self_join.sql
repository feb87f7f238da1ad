WITH v AS (SELECT * FROM party_cont WHERE party_cont_start_dt <= DATE '2024-06-30' AND party_cont_end_dt > DATE '2024-06-30')
SELECT DISTINCT h.cont_id, h.party_id AS holder_party_id, p.party_id AS payer_party_id,
       CASE WHEN h.party_id = p.party_id THEN 1 ELSE 0 END AS same_party
FROM v h JOIN v p ON p.cont_id = h.cont_id AND p.party_role_cd = 170 WHERE h.party_role_cd = 168

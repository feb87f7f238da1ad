SELECT * FROM party_indiv
WHERE party_indiv_start_dt <= DATE '2024-06-30' AND party_indiv_end_dt > DATE '2024-06-30'
  AND party_indiv_close_dt > DATE '2024-06-30'

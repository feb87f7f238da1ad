SELECT c.cont_id, c.cont_acct, g.prod_id, g.cont_gen_open_dt, g.cont_gen_matur_dt, g.cont_gen_start_dt
FROM cont c
LEFT JOIN cont_gen g ON g.cont_id = c.cont_id
     AND g.cont_gen_start_dt <= DATE '2024-06-30' AND g.cont_gen_end_dt > DATE '2024-06-30'
WHERE c.src_syst_cd = 790

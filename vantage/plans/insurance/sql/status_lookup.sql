SELECT DISTINCT cont_stat_type_cd, cont_stat_type_ds,
       CASE WHEN cont_stat_type_ds IS NULL OR cont_stat_type_ds = 'Storno pojistky' THEN 0 ELSE 1 END AS open_flag
FROM cont_gen WHERE cont_gen_start_dt <= DATE '2024-06-30' AND cont_gen_end_dt > DATE '2024-06-30'

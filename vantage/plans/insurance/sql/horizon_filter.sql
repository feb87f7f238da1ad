SELECT cont_id, cont_gen_start_dt, cont_stat_type_ds, cont_gen_matur_dt FROM cont_gen
WHERE cont_gen_start_dt <= DATE '2024-06-30' AND cont_gen_end_dt > DATE '2024-06-30'
  AND NOT coalesce(cont_stat_type_ds = 'Storno pojistky'
          AND (cont_stat_start_dt < DATE '2021-06-30' OR cont_gen_matur_dt < DATE '2021-06-30'), false)

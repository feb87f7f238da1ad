SELECT cont_id, cont_gen_start_dt, cont_gen_end_dt, prod_id, cont_stat_type_ds FROM (
  SELECT *, row_number() OVER (PARTITION BY cont_id
         ORDER BY cont_gen_start_dt DESC NULLS LAST, cont_gen_end_dt DESC NULLS LAST, prod_id ASC NULLS FIRST) AS rn
  FROM cont_gen) WHERE rn = 1

SELECT cont_id, min(cont_gen_start_dt) AS first_start, max(cont_gen_end_dt) AS last_end,
       count(DISTINCT cont_gen_start_dt) AS n_versions
FROM cont_gen GROUP BY cont_id

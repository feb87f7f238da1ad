WITH {staged} SELECT cont_id, start_dt, end_dt,
       (CASE WHEN coalesce(date_diff('day', start_dt, end_dt), 0) < 180
             THEN coalesce(date_diff('day',
                    CASE WHEN start_dt IS NOT NULL THEN greatest(start_dt, DATE '2024-05-31') END,
                    CASE WHEN end_dt IS NOT NULL THEN least(end_dt, DATE '2024-06-30') END), 0)
             ELSE 0 END)::INT AS duration_days
FROM facts_rows
WHERE prod_src_val IN (SELECT prod_src_val FROM prod_category WHERE lvl3_category = 3210 AND lvl4_category IS NULL)

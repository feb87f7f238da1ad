WITH {staged} SELECT DISTINCT customerid, cont_id, cont_acct FROM staged
WHERE active = 1 AND start_dt <= DATE '2024-06-30' AND end_dt > DATE '2024-06-30'
  AND (canceled_dt IS NULL OR canceled_dt > DATE '2024-06-30')

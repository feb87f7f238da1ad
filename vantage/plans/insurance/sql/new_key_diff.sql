WITH {staged} SELECT DISTINCT cont_acct FROM canc WHERE canceled_dt IS NOT NULL AND cont_acct IS NOT NULL
  AND cont_acct NOT IN (SELECT cont_acct FROM staged WHERE canceled_dt IS NOT NULL AND cont_acct IS NOT NULL)

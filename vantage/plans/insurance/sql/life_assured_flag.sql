WITH {staged} SELECT DISTINCT customerid, 1 AS i_life_assured_ins FROM links
WHERE cont_acct IN (SELECT cont_acct FROM in_force_keys)

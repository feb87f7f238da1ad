WITH {staged} SELECT DISTINCT customerid, 1 AS i_key_employee_ins FROM company_links
WHERE cont_acct IN (SELECT cont_acct FROM in_force_keys)

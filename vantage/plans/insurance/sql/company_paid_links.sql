WITH {staged} SELECT cont_acct, customerid FROM company_links

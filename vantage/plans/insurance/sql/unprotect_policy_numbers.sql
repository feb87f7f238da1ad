WITH {staged} SELECT customerid, cont_id, cont_acct, prod_src_val, active, premium FROM staged

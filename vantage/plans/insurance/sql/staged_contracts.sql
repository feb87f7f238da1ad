WITH {staged} SELECT customerid, cont_id, cont_acct, prod_src_val, active, status, canceled_dt, sign_dt, start_dt, end_dt,
       payment_value, premium, capital_value, first_payment_dt, typ FROM staged

WITH {staged} SELECT cont_id, cont_acct FROM child_numbers

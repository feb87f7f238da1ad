WITH {staged} SELECT customerid, count(DISTINCT cont_acct)::BIGINT AS c_total_ins,
       count(DISTINCT prod_src_val)::BIGINT AS c_prod_ins
FROM staged GROUP BY customerid

WITH {staged} SELECT c.cont_id, m.pv AS payment_value, m.prem AS premium, m.cap AS capital_value,
       m.entry_dt, m.fp AS first_payment_dt
FROM cont c LEFT JOIN meas m ON m.cont_id = c.cont_id
WHERE c.src_syst_cd = 790 AND (c.cont_type_cd = 3 OR (c.cont_type_cd = 2 AND c.cont_single_acct_in = 'Y'))

-- Links stored for D and for the month before, D run twice: one clean set of rows per date.
WITH {staged:d0_:2024-06-30}, {staged:d1_:2024-05-31}
SELECT DATE '2024-06-30' AS as_of_dt, cont_acct, customerid FROM d0_links
UNION ALL
SELECT DATE '2024-05-31' AS as_of_dt, cont_acct, customerid FROM d1_links

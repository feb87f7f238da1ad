WITH {staged}, v AS (
  SELECT payment_value AS v FROM staged
  WHERE prod_src_val = '301' AND start_dt BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'),
d AS (SELECT v, row_number() OVER (ORDER BY v ASC NULLS FIRST) AS rn FROM (SELECT DISTINCT v FROM v) x),
r AS (SELECT v, row_number() OVER (ORDER BY v ASC NULLS FIRST) AS rn FROM v)
SELECT (SELECT v FROM d WHERE rn = 1) AS standard, (SELECT v FROM r WHERE rn = 2) AS standard_family,
       (SELECT v FROM d WHERE rn = 3) AS exclusive, (SELECT v FROM d WHERE rn = 4) AS exclusive_family

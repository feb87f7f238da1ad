WITH {staged}, sp AS (SELECT DISTINCT customerid FROM client_base WHERE month_id = 202406),
f AS (
  SELECT customerid, count(*) FILTER (WHERE active = 1) AS c_active_ins,
         sum(premium) FILTER (WHERE active = 1) AS prem,
         least(min(coalesce(date_diff('day', start_dt, DATE '2024-06-30'), 1096)), 1096) AS rec
  FROM staged WHERE sign_dt < DATE '2024-06-30' AND start_dt < DATE '2024-06-30' GROUP BY customerid)
SELECT 202406 AS month_id, sp.customerid, coalesce(f.c_active_ins, 0)::BIGINT AS c_active_ins,
       coalesce(f.prem, 0)::DECIMAL(28,2) AS sum_payment_year_ins, coalesce(f.rec, 1096)::INT AS recency_start_ins
FROM sp LEFT JOIN f ON f.customerid = sp.customerid

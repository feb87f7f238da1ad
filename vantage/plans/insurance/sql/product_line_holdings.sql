WITH {staged}, g AS (
  SELECT f.customerid, l.product_line,
         count(*) FILTER (WHERE f.active = 1 AND f.end_dt > DATE '2024-06-30') AS c_running,
         count(*) FILTER (WHERE f.active = 0) AS c_closed,
         count(*) FILTER (WHERE f.start_dt > DATE '2024-05-31' AND f.start_dt < DATE '2024-06-30') AS c_opened,
         coalesce(sum(f.premium) FILTER (WHERE f.active = 1), 0)::DECIMAL(28,2) AS payment
  FROM facts_rows f JOIN lines l ON l.prod_src_val = f.prod_src_val
  GROUP BY f.customerid, l.product_line)
SELECT customerid, product_line,
       (CASE WHEN product_line = 'reg_expenses' THEN least(c_running, 1) ELSE c_running END)::BIGINT AS c_running,
       (CASE WHEN product_line = 'reg_expenses' THEN least(c_closed, 1) ELSE c_closed END)::BIGINT AS c_closed,
       (CASE WHEN product_line = 'reg_expenses' THEN least(c_opened, 1) ELSE c_opened END)::BIGINT AS c_opened,
       payment
FROM g

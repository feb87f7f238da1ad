WITH {staged}, g AS (
  SELECT customerid, count(*) FILTER (WHERE active = 1)::BIGINT AS n_active,
         coalesce(sum(premium) FILTER (WHERE active = 1), 0)::DECIMAL(28,2) AS premium_sum
  FROM staged GROUP BY customerid)
SELECT customerid, n_active, premium_sum,
       CASE WHEN n_active = 0 THEN 0.0 ELSE premium_sum::DOUBLE / n_active::DOUBLE END AS avg_premium_active
FROM g

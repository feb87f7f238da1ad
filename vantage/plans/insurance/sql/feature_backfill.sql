WITH {staged:m202307_:2023-07-31},
{staged:m202308_:2023-08-31},
{staged:m202309_:2023-09-30},
{staged:m202310_:2023-10-31},
{staged:m202311_:2023-11-30},
{staged:m202312_:2023-12-31},
{staged:m202401_:2024-01-31},
{staged:m202402_:2024-02-29},
{staged:m202403_:2024-03-31},
{staged:m202404_:2024-04-30},
{staged:m202405_:2024-05-31},
{staged:m202406_:2024-06-30},
policies AS (
  SELECT 202307 AS month_id, DATE '2023-07-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202307_staged
  UNION ALL SELECT 202308 AS month_id, DATE '2023-08-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202308_staged
  UNION ALL SELECT 202309 AS month_id, DATE '2023-09-30' AS e, active, premium, customerid, sign_dt, start_dt FROM m202309_staged
  UNION ALL SELECT 202310 AS month_id, DATE '2023-10-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202310_staged
  UNION ALL SELECT 202311 AS month_id, DATE '2023-11-30' AS e, active, premium, customerid, sign_dt, start_dt FROM m202311_staged
  UNION ALL SELECT 202312 AS month_id, DATE '2023-12-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202312_staged
  UNION ALL SELECT 202401 AS month_id, DATE '2024-01-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202401_staged
  UNION ALL SELECT 202402 AS month_id, DATE '2024-02-29' AS e, active, premium, customerid, sign_dt, start_dt FROM m202402_staged
  UNION ALL SELECT 202403 AS month_id, DATE '2024-03-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202403_staged
  UNION ALL SELECT 202404 AS month_id, DATE '2024-04-30' AS e, active, premium, customerid, sign_dt, start_dt FROM m202404_staged
  UNION ALL SELECT 202405 AS month_id, DATE '2024-05-31' AS e, active, premium, customerid, sign_dt, start_dt FROM m202405_staged
  UNION ALL SELECT 202406 AS month_id, DATE '2024-06-30' AS e, active, premium, customerid, sign_dt, start_dt FROM m202406_staged),
held AS (
  SELECT month_id, customerid, count(*) AS n, sum(premium) AS premium
  FROM policies WHERE active = 1 AND sign_dt < e AND start_dt < e GROUP BY month_id, customerid),
months AS (
  SELECT b.month_id, b.customerid, b.month_id // 100 * 12 + b.month_id % 100 AS nr,
         coalesce(n, 0) AS active, coalesce(premium, 0) AS premium
  FROM (SELECT DISTINCT month_id, customerid FROM client_base WHERE month_id BETWEEN 202307 AND 202406) b
  LEFT JOIN held USING (month_id, customerid)),
opened AS (
  SELECT m.*, greatest(m.active - coalesce(p.active, 0), 0) AS opened
  FROM months m LEFT JOIN months p ON p.customerid = m.customerid AND p.nr = m.nr - 1)
SELECT o.month_id, o.customerid, o.active::BIGINT AS c_active_ins, o.premium::DECIMAL(28,2) AS sum_payment_year_ins,
       o.opened::BIGINT AS c_opened_ins,
       (EXISTS (SELECT 1 FROM opened x WHERE x.customerid = o.customerid AND x.nr BETWEEN o.nr - 2 AND o.nr
                AND x.opened > 0))::INT AS i_opened_ins_q,
       CASE WHEN coalesce(q.premium, 0) = 0 THEN 0.0::DOUBLE
            ELSE (o.premium - q.premium)::DOUBLE / q.premium::DOUBLE END AS rel_change_payment_year_ins_q
FROM opened o LEFT JOIN months q ON q.customerid = o.customerid AND q.nr = o.nr - 3

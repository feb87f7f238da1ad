SELECT customerid,
       count(DISTINCT CASE WHEN month_id BETWEEN 202404 AND 202405 THEN month_id END) AS months_q,
       count(DISTINCT month_id) AS months_y
FROM client_base WHERE month_id BETWEEN 202307 AND 202405 GROUP BY customerid

SELECT CASE month_id WHEN 202406 THEN 0 WHEN 202405 THEN -1 WHEN 202403 THEN -3 END AS "offset", month_id, customerid
FROM client_base WHERE month_id IN (202406, 202405, 202403)

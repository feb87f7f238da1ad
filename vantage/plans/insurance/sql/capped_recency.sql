WITH {staged} SELECT customerid,
       least(min(CASE WHEN date_diff('day', canceled_dt, DATE '2024-06-30') >= 0
                      THEN date_diff('day', canceled_dt, DATE '2024-06-30') ELSE 1096 END), 1096)::INT AS recency_canceled_ins
FROM facts_rows GROUP BY customerid

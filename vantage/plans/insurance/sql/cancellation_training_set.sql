WITH {staged}
SELECT DISTINCT h.*, EXISTS (
  SELECT 1 FROM canc c WHERE c.customerid = h.customerid
   AND c.canceled_dt > last_day(make_date(h.month_id // 100, h.month_id % 100, 1))
   AND c.canceled_dt <= last_day(make_date(h.month_id // 100, h.month_id % 100, 1) + INTERVAL 3 MONTH))::INT AS i_canceled_next_q
FROM feature_history h WHERE month_id BETWEEN 202307 AND 202403 AND c_active_ins > 0

WITH months AS (
  SELECT customerid, sum(sum_payout_ins_m) AS payout, sum(c_claim_ins_m) AS claims, max(i_work_travel_ins) AS work,
         sum(c_claim_denied_ins_m) AS denied, max(i_reminder_ins_m) AS reminder, max(i_owed_ins_m) AS owed,
         sum(c_opened_risk_life_ins + c_opened_invest_life_ins + c_reg_expenses_ins) AS life_opened,
         sum(c_opened_ins) AS opened, sum(c_active_ins) AS active,
         sum(c_risk_life_ins + c_invest_life_ins + c_reg_expenses_ins) AS life, sum(sum_duration_travel_ins) AS days
  FROM feature_history WHERE month_id BETWEEN 202307 AND 202405 GROUP BY customerid)
SELECT customerid, payout AS y_sum_payout_ins, claims::BIGINT AS y_c_claim_ins, denied::BIGINT AS y_c_claim_denied_ins,
       work AS y_i_work_travel_ins, owed AS y_i_owed_ins, reminder AS y_i_reminder_ins,
       (life_opened > 0)::INT AS y_i_opened_life_ins, (opened > life_opened)::INT AS y_i_opened_nonlife_ins,
       (life > 0)::INT AS y_i_life_ins, (active > life)::INT AS y_i_nonlife_ins, days::BIGINT AS y_sum_duration_travel_ins
FROM months

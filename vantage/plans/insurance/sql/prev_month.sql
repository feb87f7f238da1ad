SELECT customerid, c_active_ins FROM feature_history WHERE month_id = 202405

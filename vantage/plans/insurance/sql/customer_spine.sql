SELECT month_id, customerid FROM client_base WHERE month_id = 202406

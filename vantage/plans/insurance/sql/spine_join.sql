WITH {staged}, sp AS (SELECT DISTINCT customerid FROM client_base WHERE month_id = 202406),
np AS (SELECT customerid, count(DISTINCT party_id) AS n FROM pcm GROUP BY customerid),
nh AS (SELECT pcm.customerid, count(DISTINCT r.cont_id) AS n FROM pcm
       JOIN party_cont r ON r.party_id = pcm.party_id AND r.party_role_cd = 168
        AND r.party_cont_start_dt <= DATE '2024-06-30' AND r.party_cont_end_dt > DATE '2024-06-30'
       GROUP BY pcm.customerid)
SELECT sp.customerid, coalesce(np.n, 0) AS n_parties, coalesce(nh.n, 0) AS n_held
FROM sp LEFT JOIN np ON np.customerid = sp.customerid LEFT JOIN nh ON nh.customerid = sp.customerid

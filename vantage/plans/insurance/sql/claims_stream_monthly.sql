WITH r AS (
  SELECT cpz, plnenie, load_ts,
         CASE WHEN regexp_full_match(dat_hlasenia_pu, '[0-9]{8}') THEN try_strptime(dat_hlasenia_pu, '%Y%m%d')::DATE END AS rep
  FROM claim_feed)
SELECT cpz, (year(rep) * 100 + month(rep))::INT AS report_month, count(*)::BIGINT AS n_rows,
       coalesce(sum(plnenie), 0)::DECIMAL(28,2) AS sum_payout
FROM r
WHERE rep IS NOT NULL AND load_ts < (last_day(rep) + INTERVAL 31 DAY)::TIMESTAMP
GROUP BY 1, 2

WITH c AS (
  SELECT 'claims' AS feed, cpz AS key_text,
         concat_ws(',',
           CASE WHEN d_vzniku_pu IS NOT NULL AND NOT coalesce(regexp_full_match(d_vzniku_pu, '[0-9]{8}')
                     AND try_strptime(d_vzniku_pu, '%Y%m%d') IS NOT NULL, false) THEN 'd_vzniku_pu' END,
           CASE WHEN dat_hlasenia_pu IS NOT NULL AND NOT coalesce(regexp_full_match(dat_hlasenia_pu, '[0-9]{8}')
                     AND try_strptime(dat_hlasenia_pu, '%Y%m%d') IS NOT NULL, false) THEN 'dat_hlasenia_pu' END,
           CASE WHEN d_revidacie IS NOT NULL AND NOT coalesce(regexp_full_match(d_revidacie, '[0-9]{8}')
                     AND try_strptime(d_revidacie, '%Y%m%d') IS NOT NULL, false) THEN 'd_revidacie' END) AS bad_columns,
         load_ts
  FROM claim_feed
  UNION ALL
  SELECT 'cancel', kod_cislo_zmluvy,
         CASE WHEN d_storna IS NOT NULL AND NOT coalesce(regexp_full_match(d_storna, '[0-9]{8}')
                   AND try_strptime(d_storna, '%Y%m%d') IS NOT NULL, false) THEN 'd_storna' END,
         load_ts
  FROM cancel_feed)
SELECT feed, key_text, bad_columns, load_ts FROM c WHERE bad_columns IS NOT NULL AND bad_columns <> ''

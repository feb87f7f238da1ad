WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(d_vzniku_pu, '[0-9]{8}') THEN try_strptime(d_vzniku_pu, '%Y%m%d')::DATE END AS occurred_dt,
         CASE WHEN regexp_full_match(dat_hlasenia_pu, '[0-9]{8}') THEN try_strptime(dat_hlasenia_pu, '%Y%m%d')::DATE END AS reported_dt,
         CASE WHEN regexp_full_match(d_revidacie, '[0-9]{8}') THEN try_strptime(d_revidacie, '%Y%m%d')::DATE END AS reviewed_dt
  FROM claim_feed),
r AS (
  SELECT *, coalesce(reviewed_dt BETWEEN DATE '2024-05-31' AND DATE '2024-06-30', false) AS rev FROM p
  WHERE occurred_dt > DATE '2024-05-31' AND occurred_dt <= DATE '2024-06-30'
    AND reviewed_dt > DATE '2024-05-31' AND reviewed_dt <= DATE '2024-06-30')
SELECT cpz,
       CASE WHEN reported_dt BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' THEN 1 ELSE 0 END AS reported,
       CASE WHEN occurred_dt BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' THEN 1 ELSE 0 END AS occurred,
       CASE WHEN rev THEN 1 ELSE 0 END AS reviewed,
       (CASE WHEN rev THEN coalesce(plnenie, 0) ELSE 0 END)::DECIMAL(18,2) AS payout,
       CASE WHEN rev AND (likvidny = 'Nelikvidny          ' OR plnenie = 0) THEN 1 ELSE 0 END AS denied,
       CASE WHEN typ_pu_popis IN ('Škoda na vozidle spôsobená stretom vozidiel', 'Havária motorového vozidla',
            'Stret so zverou', 'Škoda na vozidle spôsobená padnutým-odleteným predmetom', 'Poškodenie skla',
            'Poistenie skiel') THEN 1 ELSE 0 END AS vehicle_event,
       CASE WHEN typ_pu_popis IN ('Živel - stavba', 'Živel - domácnosť', 'Sklo - domácnosť', 'Sklo - stavba',
            'Stroj - domácnosť', 'Škoda na nehnuteľnosti', 'Stroj - stavba', 'Odcudzenie - domácnosť')
            THEN 1 ELSE 0 END AS home_event,
       CASE WHEN typ_pu_popis IN ('Denné odškodné EUR', 'Denné odškodné', 'Hosp. choroby/úrazu EUR',
            'Zrýchlené plnenie úrazu EUR', 'Trvalé následky') THEN 1 ELSE 0 END AS life_event
FROM r

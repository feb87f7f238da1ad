WITH c AS (
  SELECT cpz, plnenie,
         CASE WHEN typ_pu_popis IN ('Škoda na vozidle spôsobená stretom vozidiel', 'Havária motorového vozidla',
              'Stret so zverou', 'Škoda na vozidle spôsobená padnutým-odleteným predmetom', 'Poškodenie skla',
              'Poistenie skiel') THEN 'vehicle'
              WHEN typ_pu_popis IN ('Živel - stavba', 'Živel - domácnosť', 'Sklo - domácnosť', 'Sklo - stavba',
              'Stroj - domácnosť', 'Škoda na nehnuteľnosti', 'Stroj - stavba', 'Odcudzenie - domácnosť') THEN 'home'
              WHEN typ_pu_popis IN ('Denné odškodné EUR', 'Denné odškodné', 'Hosp. choroby/úrazu EUR',
              'Zrýchlené plnenie úrazu EUR', 'Trvalé následky') THEN 'life'
              ELSE 'other' END AS cls
  FROM claim_feed)
SELECT cpz,
       coalesce(sum(plnenie) FILTER (WHERE cls = 'vehicle'), 0)::DECIMAL(28,2) AS payout_vehicle,
       coalesce(sum(plnenie) FILTER (WHERE cls = 'home'), 0)::DECIMAL(28,2) AS payout_home,
       coalesce(sum(plnenie) FILTER (WHERE cls = 'life'), 0)::DECIMAL(28,2) AS payout_life,
       coalesce(sum(plnenie) FILTER (WHERE cls = 'other'), 0)::DECIMAL(28,2) AS payout_other
FROM c GROUP BY cpz

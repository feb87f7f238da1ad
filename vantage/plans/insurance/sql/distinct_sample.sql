SELECT rank::INT AS rank, kod_cislo_zmluvy FROM (
  SELECT kod_cislo_zmluvy, row_number() OVER (ORDER BY kod_cislo_zmluvy COLLATE "binary") AS rank
  FROM (SELECT DISTINCT kod_cislo_zmluvy FROM cancel_feed WHERE kod_cislo_zmluvy IS NOT NULL) d) x
WHERE rank <= 20

SELECT 'party' AS table_name, (SELECT count(*) FROM party)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM party) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM party WHERE party_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'party_rltd' AS table_name, (SELECT count(*) FROM party_rltd)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM party_rltd) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM party_rltd WHERE party_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'party_indiv' AS table_name, (SELECT count(*) FROM party_indiv)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM party_indiv) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM party_indiv WHERE party_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'party_cont' AS table_name, (SELECT count(*) FROM party_cont)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM party_cont) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM party_cont WHERE party_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'cont' AS table_name, (SELECT count(*) FROM cont)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cont) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM cont WHERE cont_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'cont_rltd' AS table_name, (SELECT count(*) FROM cont_rltd)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cont_rltd) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM cont_rltd WHERE cont_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'cont_gen' AS table_name, (SELECT count(*) FROM cont_gen)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cont_gen) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM cont_gen WHERE cont_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'cont_val' AS table_name, (SELECT count(*) FROM cont_val)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cont_val) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM cont_val WHERE cont_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'prod_category' AS table_name, (SELECT count(*) FROM prod_category)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM prod_category) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM prod_category WHERE prod_id IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'claim_feed' AS table_name, (SELECT count(*) FROM claim_feed)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_feed) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM claim_feed WHERE cpz IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'cancel_feed' AS table_name, (SELECT count(*) FROM cancel_feed)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cancel_feed) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM cancel_feed WHERE kod_cislo_zmluvy IS NULL)::BIGINT AS n_null_first
UNION ALL
SELECT 'client_base' AS table_name, (SELECT count(*) FROM client_base)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM client_base) d)::BIGINT AS n_distinct_rows,
       (SELECT count(*) FROM client_base WHERE month_id IS NULL)::BIGINT AS n_null_first

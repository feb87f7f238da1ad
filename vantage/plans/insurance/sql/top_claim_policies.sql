WITH n AS (SELECT cpz, count(*) AS n_rows FROM claim_feed WHERE cpz IS NOT NULL GROUP BY cpz),
t AS (SELECT count(*) AS total FROM claim_feed)
SELECT rank::INT AS rank, cpz, n_rows::BIGINT AS n_rows, n_rows::DOUBLE / total::DOUBLE AS share FROM (
  SELECT cpz, n_rows, row_number() OVER (ORDER BY n_rows DESC, cpz ASC) AS rank FROM n) x, t
WHERE rank <= 20

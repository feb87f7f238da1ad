WITH {staged}, b AS (SELECT count(*) AS n, count(canceled_dt) AS f FROM staged),
a AS (SELECT count(*) AS n, count(canceled_dt) AS f FROM canc)
SELECT b.n::BIGINT AS rows_before, b.f::BIGINT AS filled_before, (b.n - b.f)::BIGINT AS null_before,
       a.n::BIGINT AS rows_after, a.f::BIGINT AS filled_after, (a.n - a.f)::BIGINT AS null_after,
       (a.n - b.n)::BIGINT AS added_rows, (a.f - b.f)::BIGINT AS gain
FROM a, b

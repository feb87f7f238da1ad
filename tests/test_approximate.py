"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from vantage.plans.insurance import queries as Q
from vantage.plans.insurance import reach
from vantage.plans.insurance.feeds import claim_class
from vantage.plans.insurance.holdings import catalogue_lines
from vantage.plans.insurance.staging import staged_contracts
from vantage.config import RunDates
from vantage.sources.catalog import load_sources


def test_customers_per_line_within_five_percent(spark, sf001):
    got = {r.product_line: (r.approx_customers, r.n_rows) for r in Q.approx_customers_per_line_query(spark, sf001).collect()}
    src = load_sources(spark, sf001)
    rows = staged_contracts(src, RunDates()).join(catalogue_lines(src.prod_category), "prod_src_val")
    exact = {
        r.product_line: (r.n, r.rows)
        for r in rows.groupBy("product_line").agg(F.count_distinct("customerid").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    assert set(got) == set(exact)
    for line, (approx, n_rows) in got.items():
        n, rows_exact = exact[line]
        assert n_rows == rows_exact
        assert abs(approx - n) <= 0.05 * n


def test_payout_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.claim_class: r for r in Q.payout_quantiles_query(spark, sf001).collect()}
    claims = load_sources(spark, sf001).claim_feed.where(F.col("plnenie") > 0)
    values = defaultdict(list)
    for r in claims.select(claim_class("typ_pu_popis").alias("c"), F.col("plnenie").cast("double").alias("v")).collect():
        values[r.c].append(r.v)
    assert set(got) == set(values)
    for cls, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cls].n_paid == n
        for q, v in ((0.5, got[cls].p50), (0.9, got[cls].p90)):
            assert vs[0] <= v <= vs[-1]
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            target = q * n
            # Some rank the value can take lies within 1% of n of the target rank.
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_reach_within_five_percent(spark, sf001, scratch_dir):
    history = spark.read.parquet(f"{sf001}/feature_history.parquet")
    rows = [(r.month_id, r.customerid if r.c_active_ins > 0 else None) for r in history.collect()]
    months = sorted({m for m, _ in rows})
    got = {tuple(r)[:2]: r.n_customers for r in Q.insured_reach_query(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in got.items():
        exact = len({c for m, c in rows if first <= m <= last} - {None})
        assert abs(estimate - exact) <= 0.05 * exact


def test_reach_grows_month_by_month(spark, scratch_dir):
    columns = "month_id int, customerid bigint, c_active_ins bigint"
    rows = [(202312, 1, 1), (202312, 1, 1), (202312, 2, 0), (202401, 2, 0), (202402, 1, 2), (202402, 3, 1)]
    stored = {}
    for month in (202402, 202312, 202401):
        reach.store_summaries(spark.createDataFrame([r for r in rows if r[0] == month], columns), scratch_dir)
        before, stored = stored, {tuple(r)[:2]: r.n_customers for r in reach.reach(spark, scratch_dir).collect()}
    assert stored == {
        (202312, 202312): 1, (202312, 202401): 1, (202312, 202402): 2,
        (202401, 202401): 0, (202401, 202402): 2, (202402, 202402): 2,
    }
    assert before.items() <= stored.items()

"""Physical plans and output invariants of the monthly job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.plans.insurance import monthly, staging
from vantage.sources.catalog import load_sources

D = RunDates()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def flagship(spark, sf0001):
    return monthly.insurance_features(load_sources(spark, sf0001), D)


def test_no_python_udf_or_cartesian_product(flagship):
    plan = _plan(flagship)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_filters_reach_the_scans(spark, sf0001):
    plan = _plan(staging.staged_contracts(load_sources(spark, sf0001), D))
    assert "PushedFilters: [IsNotNull(src_syst_cd), EqualTo(src_syst_cd,790)" in plan
    # The validity test of the term versions is pushed as well (the plan text abbreviates long lists).
    assert "PushedFilters: [IsNotNull(cont_gen_start_dt), IsNotNull(cont_gen_end_dt)" in plan


def test_history_reads_prune_month_partitions(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = monthly.empty_history(spark).unionByName(
        spark.createDataFrame([(m, 1) for m in (202401, 202404, 202405)], "month_id int, customerid bigint"),
        allowMissingColumns=True,
    )
    rows.write.partitionBy("month_id").parquet(path)
    hist = monthly.read_history(spark, path)
    plan = _plan(monthly.prev_month(hist, D))
    assert "PartitionFilters: [isnotnull(month_id" in plan and "(month_id#" in plan
    assert [r.customerid for r in monthly.prev_month(hist, D).collect()] == [1]


def test_one_history_scan_gives_what_the_single_reads_give(spark, tmp_path):
    path = str(tmp_path / "history")
    # Made-up stored months: customer 1 has all, customer 2 only an old one, customer 3 only the last.
    rows = [(m, 1, m % 7, 10 * m % 11) for m in (*range(202307, 202313), *range(202401, 202406))]
    rows += [(202308, 2, 4, 1), (202405, 3, 2, 0)]
    numbers = [c for c in monthly.feature_types() if c not in ("month_id", "customerid")]
    made = spark.createDataFrame(rows, "month_id int, customerid bigint, a int, b int")
    types = monthly.feature_types()
    made = made.select(
        "month_id", "customerid", *[(F.col("ab"[i % 2]) + i % 3).cast(types[c]).alias(c) for i, c in enumerate(numbers)]
    )
    made.write.partitionBy("month_id").parquet(path)
    history = monthly.read_history(spark, path)
    together = monthly.history_reads(history, D)
    assert _plan(together).count("FileScan") == 1
    found = {r.customerid: r.asDict() for r in together.collect()}
    assert set(found) == {1, 2, 3}
    renamed = {"c_active_ins": "prev_c_active_ins", "sum_payment_year_ins": "prev_q_sum_payment_year_ins"}
    for read in (monthly.prev_month, monthly.prev_quarter, monthly.history_quarter, monthly.history_year):
        single = {r.customerid: r.asDict() for r in read(history, D).collect()}
        assert single
        for customer, row in found.items():
            for name in read(history, D).columns[1:]:
                assert (row[renamed.get(name, name)] or 0) == (single.get(customer, {}).get(name) or 0), (customer, name)


def test_one_row_per_spine_customer_and_capped_recency(spark, sf0001, flagship):
    rows = flagship.collect()
    spine = load_sources(spark, sf0001).client_base.where(F.col("month_id") == D.month_id)
    assert len(rows) == spine.select("customerid").distinct().count() == len({r.customerid for r in rows})
    capped = [c for c in flagship.columns if c.startswith(("recency_", "d_end_")) or c == "day_end_ins"]
    assert len(capped) == 16
    for r in rows:
        for c in capped:
            assert 0 <= r[c] <= D.cap, (c, r[c])


def test_core_features_vary_across_customers(flagship):
    """Features fed by the given tables take more than one value over the spine."""
    out = flagship
    varying = [c for c in out.columns if out.select(c).distinct().limit(2).count() > 1]
    assert {"c_active_ins", "sum_payment_year_ins", "recency_start_ins", "c_total_ins"} <= set(varying)

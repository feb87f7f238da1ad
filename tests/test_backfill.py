"""Months that build on each other: what a restart computes again, and what changes since earlier months mean."""

from __future__ import annotations

from decimal import Decimal

import pytest
import tiny

from vantage.config import RunDates
from vantage.plans.insurance import customer_history, monthly
from vantage.sources.backfill import finished_months, run_unfinished
from vantage.sources.catalog import load_sources
from vantage.sources.sinks import write_partitions

D = RunDates()
MONTHS = [monthly.month_dates(D, n) for n in (-2, -1, 0)]
HISTORY = "month_id int, customerid bigint, c_active_ins bigint, sum_payment_year_ins decimal(28,2)"


def test_a_stopped_run_repeats_only_its_month(spark, scratch_dir):
    src, path = load_sources(spark, tiny.write(spark, f"{scratch_dir}/raw")), f"{scratch_dir}/stored"
    computed = []

    def run(dates):
        computed.append(dates.month_id)
        customer_history.store_month(src, dates, path)

    def stop_in_may(dates):
        if dates.month_id == 202405:
            half = spark.createDataFrame([(202405, 99, 7, Decimal(1))], HISTORY)
            write_partitions(half, path, "month_id")
            raise KeyboardInterrupt
        run(dates)

    with pytest.raises(KeyboardInterrupt):
        run_unfinished(spark, MONTHS, path, stop_in_may)
    assert finished_months(spark, path) == {202404}
    assert run_unfinished(spark, MONTHS, path, run) == [202405, 202406]
    assert computed == [202404, 202405, 202406]
    assert run_unfinished(spark, MONTHS, path, run) == []

    clean = f"{scratch_dir}/clean"
    customer_history.backfill(src, MONTHS, clean)
    resumed, unbroken = (sorted(customer_history.read_customer_history(spark, p).collect()) for p in (path, clean))
    assert resumed == unbroken and 99 not in {r.customerid for r in resumed}


def test_changes_since_earlier_months(spark):
    money = Decimal
    stored = spark.createDataFrame(
        [
            (202403, 1, 1, money(200), 1), (202404, 1, 3, money(300), 2), (202405, 1, 3, money(300), 0),
            (202402, 2, 9, money(900), 9), (202403, 2, 0, money(0), 0), (202405, 2, 5, money(1), 0),
        ],
        f"{HISTORY}, c_opened_ins bigint",
    )
    month = spark.createDataFrame([(202406, 1, 2, money(100)), (202406, 2, 6, money(5)), (202406, 3, 0, money(0))], HISTORY)
    got = {r.customerid: tuple(r)[4:] for r in customer_history.with_changes(month, stored, D).collect()}
    assert got == {1: (0, 1, -0.5), 2: (1, 1, 0.0), 3: (0, 0, 0.0)}

"""Yearly features from running totals equal those computed from all months, also when months have left the year."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest

from vantage.config import RunDates
from vantage.plans.insurance import monthly, running_year
from vantage.plans.insurance import queries as Q

D = RunDates()


def order(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_months(spark, root, folder):
    path = os.path.join(root, folder)
    assert order(Q.running_year_query(spark, path)) == order(Q.history_year_query(spark, path))


def test_months_leave_the_year(spark, scratch_dir):
    rng = random.Random(8)
    months = [monthly.month_dates(D, n) for n in range(-15, 1)]
    rows = []
    for dates in months[:-1]:
        for customer in rng.sample(range(12), 4) if dates.as_of.year == 2024 else rng.sample(range(20), 6):
            values = [rng.randrange(2) if m.startswith("i_") else rng.randrange(4) for m in running_year.MEASURES[:-1]]
            rows.append((dates.month_id, customer, *values, Decimal(rng.randrange(1000)) / 100))
    names = ", ".join(f"{m} {'int' if m.startswith('i_') else 'bigint'}" for m in running_year.MEASURES[:-1])
    history = spark.createDataFrame(rows, f"month_id int, customerid bigint, {names}, sum_payout_ins_m decimal(18,2)")
    running_year.roll_forward(spark, history, months[1:], scratch_dir)
    for dates in months[-3:]:
        assert order(running_year.running_year(spark, scratch_dir, dates)) == order(monthly.history_year(history, dates))

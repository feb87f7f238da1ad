"""Staged contracts on the tiny warehouse with changed rows."""

from __future__ import annotations

from datetime import date

import tiny

from vantage.config import RunDates
from vantage.plans.insurance import codes as K
from vantage.plans.insurance import staging
from vantage.sources.catalog import load_sources
from vantage.sources.schemas import SCHEMAS


def test_the_latest_past_cancellation_date_counts(spark, scratch_dir):
    folder = tiny.write(spark, scratch_dir)
    days = {100: ["2024-03-01", "2024-05-01", "2024-09-01"], 101: ["2023-12-01", "2024-02-01"], 102: ["2024-07-01"]}
    rows = [(c, K.CANCELLATION_DATE, None, date.fromisoformat(d), tiny.SINCE, tiny.OPEN) for c, all_ in days.items() for d in all_]
    spark.createDataFrame(rows, SCHEMAS["cont_val"]).write.mode("overwrite").parquet(f"{folder}/cont_val.parquet")
    staged = staging.staged_contracts(load_sources(spark, folder), RunDates())
    # Policy 101 matured on 2024-01-01, so its later date is none.
    assert {r.cont_id: r.canceled_dt for r in staged.collect()} == {
        100: date(2024, 5, 1), 101: date(2023, 12, 1), 102: None, 103: None,
    }

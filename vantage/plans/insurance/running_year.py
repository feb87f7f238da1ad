"""Yearly features from running totals: a month reads only the month that enters its year and the one that leaves it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.plans.insurance.monthly import year_features
from vantage.sources.backfill import run_unfinished
from vantage.sources.sinks import read_stored, replace_partition

#: Months before the as-of month that make up its year.
YEAR = 11
#: The stored features that the yearly ones sum up.  Of a flag, the total counts the months that had it.
MEASURES = (
    "c_active_ins", "c_opened_ins", "c_claim_ins_m", "c_claim_denied_ins_m", "c_risk_life_ins", "c_invest_life_ins",
    "c_opened_risk_life_ins", "c_opened_invest_life_ins", "c_reg_expenses_ins", "i_work_travel_ins", "i_owed_ins_m",
    "i_reminder_ins_m", "sum_duration_travel_ins", "sum_payout_ins_m",
)
TOTALS = "customerid bigint, n_rows bigint, " + ", ".join(
    f"{m} {'decimal(28,2)' if m == 'sum_payout_ins_m' else 'bigint'}" for m in MEASURES
)


def read_totals(spark: SparkSession, path: str, month_id: int) -> DataFrame:
    """Each customer's totals over the year before ``month_id``."""
    return read_stored(spark, path, f"{TOTALS}, month_id int").where(F.col("month_id") == month_id).drop("month_id")


def next_totals(totals: DataFrame, history: DataFrame, dates: RunDates) -> DataFrame:
    """The totals for the month at ``dates`` from those of the month before it."""

    def month(offset: int, sign: int) -> DataFrame:
        rows = history.where(F.col("month_id") == dates.month_key(offset))
        return rows.select("customerid", F.lit(sign).alias("n_rows"), *((F.col(m) * sign).alias(m) for m in MEASURES))

    both = totals.unionByName(month(-1, 1)).unionByName(month(-1 - YEAR, -1)).groupBy("customerid")
    sums = both.agg(*(F.sum(c).alias(c) for c in ("n_rows", *MEASURES))).where("n_rows > 0")
    return sums.selectExpr(*(f"CAST({c.split()[0]} AS {c.split()[1]})" for c in TOTALS.split(", ")))


def roll_forward(spark: SparkSession, history: DataFrame, months: Iterable[RunDates], path: str) -> None:
    """Store the totals of each month that has none yet, oldest first.

    The first month of all must be the one after ``history`` begins, as
    totals start from nothing there.
    """

    def run(dates: RunDates) -> None:
        totals = next_totals(read_totals(spark, path, dates.month_key(-1)), history, dates)
        replace_partition(totals.withColumn("month_id", F.lit(dates.month_id)), path, "month_id", dates.month_id)

    run_unfinished(spark, months, path, run)


def running_year(spark: SparkSession, path: str, dates: RunDates) -> DataFrame:
    """The eleven yearly features of each customer, the same as ``monthly.history_year`` gives."""
    totals = read_totals(spark, path, dates.month_id)
    return totals.select("customerid", *year_features(F.col, lambda flag: F.least(F.col(flag), F.lit(1)).cast("int")))

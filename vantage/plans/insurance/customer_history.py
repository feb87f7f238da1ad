"""A stored history of each customer's policies and premium, with what changed since earlier months."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import flag, guarded_ratio
from vantage.plans.insurance import holdings, staging
from vantage.sources.backfill import run_unfinished
from vantage.sources.catalog import Sources
from vantage.sources.sinks import read_stored, replace_partition

COLUMNS = (
    "customerid bigint, c_active_ins bigint, sum_payment_year_ins decimal(28,2), c_opened_ins bigint, "
    "i_opened_ins_q int, rel_change_payment_year_ins_q double, month_id int"
)


def read_customer_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored months, none if nothing has been stored yet."""
    rows = read_stored(spark, path, COLUMNS)
    return rows.select("month_id", *[c for c in rows.columns if c != "month_id"])


def with_changes(month: DataFrame, stored: DataFrame, dates: RunDates) -> DataFrame:
    """``month``'s policies and premium per customer beside those of the ``stored`` months before it.

    Policies opened since last month, whether any were in the last three
    months, and the relative change of the premium over three months.  A
    customer without a row in an earlier month had nothing then.
    """

    def earlier(offset: int, name: str) -> Column:
        return F.max(F.when(F.col("month_id") == dates.month_key(offset), F.col(name)))

    before = stored.where(F.col("month_id").between(dates.month_key(-3), dates.month_key(-1))).groupBy("customerid")
    before = before.agg(
        earlier(-1, "c_active_ins").alias("active_before"),
        F.greatest(earlier(-1, "c_opened_ins"), earlier(-2, "c_opened_ins")).alias("opened_before"),
        earlier(-3, "sum_payment_year_ins").alias("premium_before"),
    )
    nothing = F.lit(0)
    opened = F.greatest(F.col("c_active_ins") - F.coalesce("active_before", nothing), nothing).cast("bigint")
    rows = month.join(before, "customerid", "left").withColumn("c_opened_ins", opened)
    return rows.select(
        "month_id",
        "customerid",
        "c_active_ins",
        "sum_payment_year_ins",
        "c_opened_ins",
        flag(F.greatest("c_opened_ins", "opened_before") > 0).alias("i_opened_ins_q"),
        guarded_ratio(F.col("sum_payment_year_ins") - F.col("premium_before"), "premium_before").alias(
            "rel_change_payment_year_ins_q"
        ),
    )


def month_rows(src: Sources, dates: RunDates, path: str) -> DataFrame:
    """One row per customer of the month at ``dates``, computed from the raw tables and the months stored at ``path``."""
    month = holdings.customer_features_minimal(staging.staged_contracts(src, dates), src.client_base, dates)
    return with_changes(month.drop("recency_start_ins"), read_customer_history(src.spark, path), dates)


def store_month(src: Sources, dates: RunDates, path: str) -> None:
    """Compute one month and make it the whole content of its partition."""
    replace_partition(month_rows(src, dates, path), path, "month_id", dates.month_id)


def backfill(src: Sources, months: Iterable[RunDates], path: str) -> list[int]:
    """Store every month that is not finished yet, oldest first; returns those that it computed."""
    return run_unfinished(src.spark, months, path, lambda dates: store_month(src, dates, path))

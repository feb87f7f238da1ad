"""Tables built month by month, where a stopped run goes on with the month it was in."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from vantage.config import RunDates
from vantage.sources.sinks import read_stored


def _record(path: str) -> str:
    return f"{path.rstrip('/')}-finished"


def finished_months(spark: SparkSession, path: str) -> set[int]:
    """The months of the table at ``path`` that are stored whole."""
    return {r.month_id for r in read_stored(spark, _record(path), "month_id int").collect()}


def run_unfinished(
    spark: SparkSession, months: Iterable[RunDates], path: str, run: Callable[[RunDates], object]
) -> list[int]:
    """Call ``run`` for each month that is not finished yet, oldest first; returns the months it ran.

    ``run`` computes a month from the months before it and replaces its
    partition of ``path``.  Only then is the month recorded as finished, next
    to the table: wherever a run stops, the next one repeats that month whole
    and leaves the earlier ones alone.
    """
    done, ran = finished_months(spark, path), []
    for dates in sorted(months, key=lambda d: d.as_of):
        if dates.month_id not in done:
            run(dates)
            row = spark.createDataFrame([(dates.month_id,)], "month_id int")
            row.coalesce(1).write.mode("append").parquet(_record(path))
            ran.append(dates.month_id)
    return ran

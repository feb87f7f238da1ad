"""Run parameters and session helpers."""

from __future__ import annotations

import calendar
import re
import tempfile
import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession


def shift_months(d: date, n: int) -> date:
    """Shift ``d`` by ``n`` calendar months, mapping a month end to a month end.

    ``2024-06-30`` shifted by -1 is ``2024-05-31``; a day that does not exist
    in the target month is clamped to its last day.
    """
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = calendar.monthrange(year, month)[1]
    if d.day == calendar.monthrange(d.year, d.month)[1]:
        return date(year, month, last)
    return date(year, month, min(d.day, last))


def month_id_of(d: date) -> int:
    """The integer ``yyyyMM`` key of a date."""
    return d.year * 100 + d.month


def month_end(month_id: int) -> date:
    """Last day of the month ``yyyyMM``."""
    year, month = divmod(month_id, 100)
    return date(year, month, calendar.monthrange(year, month)[1])


@dataclass(frozen=True)
class RunDates:
    """The as-of date ``as_of`` (D) and the history horizon ``horizon`` (H).

    Every derived value is a plain Python scalar so that Spark receives
    literals: filters stay foldable and month-partition pruning applies.
    """

    as_of: date = date(2024, 6, 30)
    horizon: date = date(2021, 6, 30)

    @property
    def cap(self) -> int:
        """Days from the horizon to the as-of date: ceiling and default of recency features."""
        return (self.as_of - self.horizon).days

    @property
    def month_id(self) -> int:
        return month_id_of(self.as_of)

    def month(self, n: int) -> date:
        """The as-of date shifted by ``n`` months, month end kept."""
        return shift_months(self.as_of, n)

    def month_key(self, n: int) -> int:
        return month_id_of(self.month(n))

    @property
    def last_month(self) -> date:
        """M(-1): the start of the trailing one-month window."""
        return self.month(-1)

    def with_as_of(self, as_of: date) -> "RunDates":
        return RunDates(as_of=as_of, horizon=self.horizon)

    def days_before(self, d: date) -> int:
        return (self.as_of - d).days

    def plus_days(self, n: int) -> date:
        return self.as_of + timedelta(days=n)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  Only in local mode, where all tasks share one machine, may
    both be unset; a fresh private folder then serves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="vantage-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"

"""Tables that a job writes once and reads again, and joins with small label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.config import scratch_path

#: A lookup table is sent whole to every task only up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it as read from there.

    The stage cuts the lineage: a lost executor costs the tasks it ran, not the
    stages before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``left`` with a table of a few numeric columns without moving ``left`` when its size allows.

    Beyond ``BROADCAST_ROWS`` rows Spark shuffles both sides instead.
    """
    small = right.count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if small else right, on, how)

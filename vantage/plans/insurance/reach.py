"""How many different customers were insured in any range of months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.sources.sinks import read_stored, write_partitions

#: log2 of a summary's counters: an estimate is off by about 0.8 % (one standard error), in 16 KB at most.
PRECISION = 14


def store_summaries(history: DataFrame, path: str) -> None:
    """Store a mergeable summary of the insured customers of each month in ``history``; other stored months stay."""
    insured = F.when(F.col("c_active_ins") > 0, F.col("customerid"))
    summaries = history.groupBy("month_id").agg(F.hll_sketch_agg(insured, F.lit(PRECISION)).alias("customers"))
    write_partitions(summaries, path, "month_id")


def reach(spark: SparkSession, path: str) -> DataFrame:
    """Insured customers in every range of stored months, each counted once, estimated from the summaries alone.

    From each first month on, a running union takes in one month after the
    other, so each range costs one union.
    """
    months = read_stored(spark, path, "customers binary, month_id int")
    so_far = Window.orderBy("month_id").rowsBetween(Window.unboundedPreceding, 0)
    ranges = months.withColumn("starts", F.collect_list("month_id").over(so_far))
    ranges = ranges.withColumn("from_month", F.explode("starts"))
    longer = Window.partitionBy("from_month").orderBy("month_id").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select(
        "from_month",
        F.col("month_id").alias("to_month"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(longer)).cast("double").alias("n_customers"),
    )

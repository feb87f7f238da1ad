"""Grouping, ranking and summarising operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.columns import col
from vantage.sources.sinks import materialize


def sum_if(cond: Column, value: Column | str | int = 1) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when none do."""
    v = F.lit(value) if isinstance(value, int) else col(value)
    return F.sum(F.when(cond, v).otherwise(F.lit(0)))


def max_if(cond: Column, value: Column | str | int = 1) -> Column:
    """Maximum of ``value`` over rows meeting ``cond``, 0 for the others."""
    v = F.lit(value) if isinstance(value, int) else col(value)
    return F.max(F.when(cond, v).otherwise(F.lit(0)))


def capped_min(days: Column, cap: int, cond: Column | None = None) -> Column:
    """Smallest ``days`` over rows meeting ``cond`` (others count as ``cap``), at most ``cap``.

    Recency features: with no qualifying row the result is ``cap``.
    """
    value = days if cond is None else F.when(cond, days)
    return F.least(F.min(F.coalesce(value, F.lit(cap))), F.lit(cap)).cast("int")


def survivor(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a mixed-direction ``order``.

    ``row_number() == 1`` is planned with a partial window group limit before
    the shuffle, so every map task already keeps only its best row per key and
    a hot key cannot overload one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def widen(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    names: dict[str, str],
    agg: str = "sum",
) -> DataFrame:
    """Pivot fixed ``label`` values into columns (``{label value: column name}``).

    The value list is always passed, so Spark does not scan for distinct labels.
    """
    values = list(names)
    pivoted = df.groupBy(*keys).pivot(label, values).agg(getattr(F, agg)(value))
    return pivoted.select(*keys, *[F.col(f"`{v}`").alias(names[v]) for v in values])


def nth_values(values: DataFrame, column: str, picks: dict[str, tuple[int, bool]]) -> DataFrame:
    """One row of order statistics of ``column``, ascending with NULL first.

    ``picks`` maps an output name to ``(n, distinct)``: the n-th smallest value,
    counting either distinct values or every row.  A position beyond the
    available values is NULL.  Only the ``max(n)`` smallest values ever leave
    the map tasks (a global top-k), so the input may be arbitrarily large.
    """
    v = F.col(column)
    tops = []
    for distinct in (False, True):
        need = max((n for n, d in picks.values() if d == distinct), default=0)
        if not need:
            continue
        src = values.select(v)
        if distinct:
            src = src.distinct()
        top = src.orderBy(v.asc_nulls_first()).limit(need)
        tops.append(top.select(F.lit(distinct).alias("distinct"), v.alias("v")))
    both = tops[0]
    for t in tops[1:]:
        both = both.unionByName(t)
    item = F.struct(F.col("v").isNotNull().alias("filled"), F.col("v").alias("v"))
    arrays = both.agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("distinct") == F.lit(d), item))).alias(f"arr_{int(d)}")
            for d in (False, True)
        ]
    )
    return arrays.select(
        *[
            F.try_element_at(F.col(f"arr_{int(d)}"), F.lit(n)).getField("v").alias(name)
            for name, (n, d) in picks.items()
        ]
    )


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based rank.

    A global top-k: each task keeps its own best ``n`` rows, so only
    ``n * tasks`` rows are merged; the rank is numbered over those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with the place of each row under ``order``, from 1 on, as ``name``.

    Tasks take consecutive ranges of the order and number their own rows; only
    the ranges' row counts are summed up in one place.
    """
    rows = materialize(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("__range").agg(F.count("*").alias("__n"))
    counts = counts.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order)) + F.col("__before")
    return rows.join(counts, "__range").select(*df.columns, place.cast("bigint").alias(name))


def envelope(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Earliest start and latest end per key."""
    return df.groupBy(*keys).agg(F.min(start).alias(start), F.max(end).alias(end))

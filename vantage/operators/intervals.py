"""Operators over validity intervals ``[start, end)`` of many keys."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def without_overlaps(intervals: DataFrame, key: str, start: str, end: str, order: Sequence[Column]) -> DataFrame:
    """Disjoint intervals per key that cover the same days as ``intervals``.

    Where several overlap, the one with the greatest ``order``, a list of whole
    numbers, keeps the days; the others lose them.  An interval may so fall
    into several pieces, each with all its columns.  Intervals with a null
    bound or without a day vanish.

    A key's intervals pass one task in the order of their starts.  It keeps
    those that have begun in a heap, so no interval is compared with all others.
    """
    names = [c for c in intervals.columns if c not in (start, end)]
    days = [F.unix_date(start).alias("__from"), F.unix_date(end).alias("__to")]
    rank = F.array(*(-c.cast("long") for c in order)).alias("__rank")
    rows = intervals.where(F.col(start) < F.col(end)).select(*days, rank, *names)
    rows = rows.repartition(key).sortWithinPartitions(key, "__from")
    place = names.index(key)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun: list[tuple] = []  # (rank, end, other columns) of intervals that may still win days
        day, current, pieces, schema = 0, None, [], None

        def win_days(until: float) -> None:
            nonlocal day
            while begun and day < until:
                _, last, columns = begun[0]
                if last <= day:
                    heapq.heappop(begun)
                    continue
                pieces.append((day, min(last, until), *columns))
                day = pieces[-1][1]
            day = until

        def table() -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * len(schema)
            pieces.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            fields = [f for f in batch.schema if f.name != "__rank"]
            schema = pa.schema(fields)
            for first, last, order_, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != columns[place]:
                    win_days(float("inf"))
                    begun.clear()
                    current, day = (columns[place],), first
                win_days(first)
                heapq.heappush(begun, (order_, last, tuple(columns)))
            yield table()
        win_days(float("inf"))
        if pieces:
            yield table()

    types = {f.name: f.dataType.simpleString() for f in intervals.schema}
    out = rows.mapInArrow(sweep, ", ".join(["__from int, __to int", *(f"`{c}` {types[c]}" for c in names)]))
    dates = {start: F.date_from_unix_date("__from"), end: F.date_from_unix_date("__to")}
    return out.select(*(dates.get(c, F.col(c)).alias(c) for c in intervals.columns))


def join_at_own_date(events: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """``events`` with the columns of the interval valid on each one's own date ``at``, or nulls.

    ``intervals`` must not overlap (see ``without_overlaps``).  Events and
    interval starts are sorted together per key, and each event looks back to
    the last start, so no event is compared with every interval.
    """
    found = [c for c in intervals.columns if c != key]
    starts = intervals.select(key, F.col(start).alias("__day"), F.struct(*found).alias("__found"))
    both = starts.unionByName(
        events.select(key, F.col(at).alias("__day"), F.struct(*events.columns).alias("__event")), allowMissingColumns=True
    )
    # A start comes before the events of its day: nulls sort first.
    order = Window.partitionBy(key).orderBy("__day", F.col("__event").isNotNull())
    latest = F.last("__found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = both.withColumn("__found", latest).where(F.col("__event").isNotNull())
    valid = F.col(f"__found.{end}") > F.col("__day")
    return rows.select("__event.*", *(F.when(valid, F.col(f"__found.{c}")).alias(c) for c in found))


def gaps(intervals: DataFrame, key: str, start: str, end: str, until: Column) -> DataFrame:
    """``(key, gap_start, return_dt, gap_days)``: the days up to ``until`` that follow an interval and lie in none.

    ``until`` is the last day that counts.  ``return_dt`` is the day the next
    interval starts, null for a gap that is still open then.  Nested, touching
    and repeated intervals leave no gap between them.
    """
    close = F.date_add(until, 1)
    rows = intervals.where((F.col(start) < F.col(end)) & (F.col(start) < close)).select(key, start, end).distinct()
    order = Window.partitionBy(key).orderBy(start, end)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select(key, reach.alias("gap_start"), F.lead(start).over(order).alias("return_dt"))
    back = F.coalesce("return_dt", close)
    return rows.where(F.col("gap_start") < back).select(
        key, "gap_start", "return_dt", F.datediff(back, "gap_start").alias("gap_days")
    )

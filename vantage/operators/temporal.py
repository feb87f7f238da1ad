"""Operators over versioned tables and dated rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.columns import col, flag, valid_at


def as_of(df: DataFrame, d: date, start: str, end: str, close: str | None = None) -> DataFrame:
    """Versions valid at ``d`` (``start <= d < end``), optionally also not closed (``close > d``).

    A NULL bound fails the test.  The predicate compares columns with a
    literal, so it is pushed into the parquet scan.
    """
    cond = valid_at(start, end, d)
    if close is not None:
        cond = cond & (F.col(close) > F.lit(d))
    return df.where(cond)


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    d: date,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the right-hand versions valid at ``d``.

    The validity test is applied to the right side before the join, so a left
    join keeps left rows without a valid version (one row with NULLs) and
    multiple valid versions fan out as they do in SQL.
    """
    return left.join(as_of(right, d, start, end), on=on, how=how)


def in_window(c: str | Column, lo: date, hi: date, closed: str = "left_open") -> Column:
    """Window membership under the three conventions used for "last month".

    ``left_open``: lo < c <= hi; ``closed``: lo <= c <= hi; ``open``: lo < c < hi.
    A NULL value is outside every window.
    """
    c = col(c)
    lo_l, hi_l = F.lit(lo), F.lit(hi)
    if closed == "left_open":
        return (c > lo_l) & (c <= hi_l)
    if closed == "closed":
        return (c >= lo_l) & (c <= hi_l)
    if closed == "open":
        return (c > lo_l) & (c < hi_l)
    raise ValueError(f"unknown window convention {closed!r}")


def window_flags(df: DataFrame, c: str, lo: date, hi: date, names: dict[str, str]) -> DataFrame:
    """Add one 0/1 column per window convention: ``{output name: convention}``."""
    return df.select(*df.columns, *[flag(in_window(c, lo, hi, conv)).alias(n) for n, conv in names.items()])


def drop_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL are kept."""
    return df.where(~F.coalesce(cond, F.lit(False)))

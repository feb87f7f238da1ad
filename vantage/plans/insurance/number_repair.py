"""Contract numbers that mistyped policy numbers in the feeds may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.sources.sinks import materialize


def _shorter(text: str) -> Column:
    """``(place, rest)`` for each way to leave one character out of ``text``."""
    length = F.length(text)
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    rest = lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, length))
    return F.transform(places, lambda i: F.struct(i.alias("place"), rest(i).alias("rest")))


def _keys(text: str, whole: str, cut: str) -> Column:
    """Keys that two texts share if and only if one changed, added or missing character tells them apart.

    A changed character leaves the same rest at the same place.  The text with
    the extra character equals the other one without it: the keys ``whole`` of
    one side meet the keys ``cut`` of the other.
    """
    shorter = _shorter(text)
    changed = F.transform(shorter, lambda s: F.concat_ws(":", s.place, s.rest))
    extra = F.transform(shorter, lambda s: F.concat(F.lit(cut), s.rest))
    return F.explode(F.concat(changed, extra, F.array(F.concat(F.lit(whole), F.col(text)))))


def repair_numbers(feed_rows: DataFrame, contract_numbers: DataFrame) -> DataFrame:
    """For each ``feed_number`` of ``feed_rows`` that is no contract's ``cpz``, the contract numbers it may stand for.

    Numbers that differ in leading zeros only come first; where there are
    none, those one character away.  A number without candidates keeps a row
    with nulls.  Keys of all texts with one character left out lead to the
    candidates, so no number is compared with all others.
    """
    known = contract_numbers.select(F.col("cpz").alias("cont_acct")).where("cont_acct IS NOT NULL").distinct()
    counted = feed_rows.where("feed_number IS NOT NULL").groupBy("feed_number").agg(F.count("*").alias("n_rows"))
    lost = materialize(counted.join(known, F.col("feed_number") == F.col("cont_acct"), "left_anti"))

    digits = lambda c: F.regexp_replace(c, "^0+", "")
    zeros = lost.join(known, digits("feed_number") == digits("cont_acct")).select("feed_number", "cont_acct")
    others = lost.select("feed_number").join(zeros, "feed_number", "left_anti")
    mistyped = others.withColumn("key", _keys("feed_number", "w", "c"))
    near = mistyped.join(known.withColumn("key", _keys("cont_acct", "c", "w")), "key")
    near = near.select("feed_number", "cont_acct").distinct()

    found = zeros.withColumn("difference", F.lit("zeros")).unionByName(near.withColumn("difference", F.lit("character")))
    candidates = F.count("cont_acct").over(Window.partitionBy("feed_number")).alias("n_candidates")
    rows = lost.join(found, "feed_number", "left")
    return rows.select("feed_number", "cont_acct", "difference", candidates, "n_rows")

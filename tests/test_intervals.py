"""Interval operators against counting day by day."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from vantage.operators.intervals import gaps, join_at_own_date, without_overlaps

DAY = date(2024, 1, 1)
SPANS = "k string, since date, until date, n int, label string"


def on(day):
    return None if day is None else DAY + timedelta(days=day)


def random_spans(count, seed):
    rng = random.Random(seed)
    starts = [(rng.choice(["a", "b", None]), rng.randrange(40), rng.randrange(-3, 25), i) for i in range(count)]
    return [(k, on(s), on(s + length), n, str(n)) for k, s, length, n in starts] + [("a", None, on(3), 99, "x"), ("b", on(3), None, 99, "x")]


def winner(spans, key, day):
    valid = [s for s in spans if s[0] == key and s[1] and s[2] and s[1] <= day < s[2]]
    return max(valid, key=lambda s: s[3], default=None)


def test_the_greatest_interval_keeps_each_day(spark):
    spans = random_spans(60, 1)
    got = without_overlaps(spark.createDataFrame(spans, SPANS), "k", "since", "until", [F.col("n")]).collect()
    for key in ("a", "b", None):
        for day in map(on, range(-5, 80)):
            found = [r for r in got if r.k == key and r.since <= day < r.until]
            want = winner(spans, key, day)
            assert [(r.n, r.label) for r in found] == ([want[3:]] if want else [])
    assert without_overlaps(spark.createDataFrame([], SPANS), "k", "since", "until", [F.col("n")]).count() == 0


def test_each_event_finds_the_interval_of_its_own_date(spark):
    spans = [s for s in random_spans(40, 2) if s[0]]
    rng = random.Random(3)
    events = [(i, rng.choice("abc"), on(rng.choice([None, *range(70)]))) for i in range(300)]
    best = without_overlaps(spark.createDataFrame(spans, SPANS), "k", "since", "until", [F.col("n")])
    got = join_at_own_date(spark.createDataFrame(events, "id int, k string, at date"), best, "k", "at", "since", "until")
    want = {i: at and winner(spans, k, at) for i, k, at in events}
    assert {r.id: r.n for r in got.collect()} == {i: w and w[3] for i, w in want.items()}
    assert got.count() == 300


def test_gaps_are_the_days_in_no_interval(spark):
    nested = [("n", 0, 30), ("n", 5, 10), ("n", 30, 35), ("n", 40, 45), ("n", 40, 45), ("n", 90, 99)]
    late = [("late", 70, 80), ("whole", 0, 300), ("never", 5, 5)]
    spans = spark.createDataFrame([(k, on(a), on(b)) for k, a, b in nested + late], "k string, since date, until date")
    got = gaps(spans, "k", "since", "until", F.lit(on(60)))
    assert sorted(map(tuple, got.collect())) == [("n", on(35), on(40), 5), ("n", on(45), None, 16)]

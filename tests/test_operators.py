"""Generic operators against brute-force answers on small hand-built inputs."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from vantage.operators.aggregates import capped_min, nth_values, survivor, top_k, widen
from vantage.operators.graph import connected_components


def test_nth_values_example(spark):
    df = spark.createDataFrame([(Decimal("10"),), (Decimal("10"),), (Decimal("20"),), (Decimal("30"),)], "v decimal(18,2)")
    row = nth_values(df, "v", {"a": (1, True), "b": (2, False), "c": (3, True), "d": (4, True)}).collect()[0]
    assert (row.a, row.b, row.c, row.d) == (Decimal("10.00"), Decimal("10.00"), Decimal("30.00"), None)


def test_nth_values_null_first(spark):
    df = spark.createDataFrame([(None,), (Decimal("5"),)], "v decimal(18,2)")
    row = nth_values(df, "v", {"a": (1, True), "b": (2, True)}).collect()[0]
    assert (row.a, row.b) == (None, Decimal("5.00"))


def test_survivor_mixed_order(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 9), (1, 2, 3), (2, 7, 1)], "k int, a int, b int")
    got = sorted(tuple(r) for r in survivor(df, ["k"], [F.col("a").desc(), F.col("b").asc()]).collect())
    assert got == [(1, 2, 3), (2, 7, 1)]


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k string, n int")
    got = [tuple(r) for r in top_k(df, [F.col("n").desc(), F.col("k").asc()], 2).orderBy("rank").collect()]
    assert got == [("a", 3, 1), ("b", 3, 2)]


def test_widen_fixed_labels(spark):
    df = spark.createDataFrame([(1, "x", 2), (1, "x", 3), (1, "zz", 9), (2, "y", 1)], "k int, l string, v int")
    got = {r.k: (r.cx, r.cy) for r in widen(df, ["k"], "l", "v", {"x": "cx", "y": "cy"}).collect()}
    assert got == {1: (5, None), 2: (None, 1)}


def test_capped_min(spark):
    df = spark.createDataFrame([(1, 5), (1, -3), (2, 2000), (3, None)], "k int, d int")
    got = dict(tuple(r) for r in df.groupBy("k").agg(capped_min(F.col("d"), 100, F.col("d") >= 0)).collect())
    assert got == {1: 5, 2: 100, 3: 100}


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(12)] + [(5, 5)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: (r.component, r.size) for r in connected_components(df, "a", "b").collect()}
    assert got == _brute_components(edges)

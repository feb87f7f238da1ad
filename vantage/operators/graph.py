"""Connected components of an edge table, as iterated DataFrame joins.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n)
rounds whatever the component diameter.  Each round is two grouped minima
and two joins on the node id; no node's neighbour list is ever gathered into
one task.  The edge table is checkpointed every round to the shared
checkpoint folder, which keeps the lineage short and lets a lost executor be
recovered from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.config import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self-links and repeats removed."""
    return (
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the minimum of u's closed neighbourhood.
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = d.join(m, "u").where(F.col("v") > F.col("u"))
    return _canonical(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    # u and its smaller neighbours are linked to the minimum of that set.
    d = _both_ways(e).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points at its component minimum (a set of stars)."""
    leaves = e.select(F.col("hi").alias("node"))
    centres = e.select(F.col("lo").alias("node")).distinct()
    centre_is_leaf = centres.join(leaves.distinct(), "node", "left_semi").limit(1).count() > 0
    if centre_is_leaf:
        return False
    two_parents = leaves.groupBy("node").count().where(F.col("count") > 1).limit(1).count() > 0
    return not two_parents


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component, size)`` for every node of ``edges``.

    ``component`` is the smallest node id of the node's connected component.
    Nodes appearing only in self-links form components of their own.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    e = _canonical(pairs).checkpoint(eager=True)
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            break
    label = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    labelled = nodes.join(label, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", F.col("size").cast("bigint"))

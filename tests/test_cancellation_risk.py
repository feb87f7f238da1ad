"""Chances of cancellation on months the model has not seen, and numbering across tasks."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from vantage.operators.aggregates import numbered
from vantage.plans.insurance import queries as Q
from vantage.plans.insurance.cancellation_risk import cancellation_risk


def test_scores_beat_the_average_on_later_months(spark, root):
    folder = os.path.join(root, "sf0.1")
    rows = Q.cancellation_training_set_query(spark, folder).cache()
    known = rows.where("month_id <= 202312")
    share = known.agg(F.avg("i_canceled_next_q")).first()[0]
    # Outcomes of later months are turned round: they must not matter.
    later = rows.where("month_id > 202312").withColumn("i_canceled_next_q", 1 - F.col("i_canceled_next_q"))
    scores = {r.customerid: r for r in cancellation_risk(known.unionByName(later), 202312, 202403).collect()}
    real = [(scores[r.customerid].risk, r.i_canceled_next_q) for r in rows.where("month_id = 202403").collect()]
    loss = lambda chance: -sum(math.log(chance(p) if y else 1 - chance(p)) for p, y in real) / len(real)
    assert loss(lambda p: p) < loss(lambda p: share)
    mean = lambda label: sum(p for p, y in real if y == label) / sum(y == label for _, y in real)
    assert mean(1) > mean(0)
    ranked = sorted(scores.values(), key=lambda r: (-r.risk, r.customerid))
    assert [r.risk_rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_nothing_to_learn_from_gives_no_risk(spark):
    rows = spark.createDataFrame([(202403, 2, 1, 0), (202403, 1, 3, 1)], "month_id int, customerid bigint, c int, i_canceled_next_q int")
    assert sorted(map(tuple, cancellation_risk(rows, 202312, 202403).collect())) == [(1, 0.0, 1), (2, 0.0, 2)]


def test_rows_are_numbered_across_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("v"), (F.col("id") % 3).alias("w"))
    got = numbered(rows, [F.col("w").desc(), F.col("v")], "nr").collect()
    assert [r.nr for r in sorted(got, key=lambda r: (-r.w, r.v))] == list(range(1, 1001))
    assert numbered(rows.where("false"), [F.col("v")], "nr").count() == 0

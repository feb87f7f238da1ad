"""Which customers are about to cancel: learning rows with known outcomes, and scores learnt from them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.columns import month_key
from vantage.operators.aggregates import numbered

#: Months after a stored month in which a cancellation counts as its outcome.
HORIZON = 3


def with_outcomes(history: DataFrame, cancellations: DataFrame, first: int, last: int) -> DataFrame:
    """Insured customers' distinct rows of the months ``first`` to ``last``, with ``i_canceled_next_q``.

    It is 1 if ``cancellations(customerid, canceled_dt)`` has a date in the
    three months after the row's month.  Each date therefore belongs to the
    three months before its own, which are joined by key.
    """
    rows = history.where(F.col("month_id").between(first, last) & (F.col("c_active_ins") > 0)).distinct()
    canceled = cancellations.where("canceled_dt IS NOT NULL").select("customerid", F.trunc("canceled_dt", "month").alias("m"))
    months = F.array(*(month_key(F.add_months("m", -n)) for n in range(1, HORIZON + 1)))
    outcomes = canceled.distinct().select("customerid", F.explode(months).alias("month_id")).distinct()
    joined = rows.join(outcomes.withColumn("i_canceled_next_q", F.lit(1)), ["month_id", "customerid"], "left")
    return joined.select(*rows.columns, F.coalesce("i_canceled_next_q", F.lit(0)).alias("i_canceled_next_q"))


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` with all stored features as one vector; amounts by their order of magnitude."""
    names = [c for c in rows.columns if c not in ("month_id", "customerid", "i_canceled_next_q")]

    def value(name: str) -> Column:
        number = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        return F.signum(number) * F.log1p(F.abs(number))

    return rows.withColumn("features", array_to_vector(F.array(*map(value, names))))


def cancellation_risk(rows: DataFrame, learn_until: int, month_id: int) -> DataFrame:
    """Each customer's chance to cancel within three months of ``month_id``, and its rank, 1 for the highest.

    ``rows`` are those of ``with_outcomes``.  A logistic regression learns from
    the months up to ``learn_until``, whose outcomes are known by then, and sees
    neither the customer's id nor the month.  Customers with several rows keep
    the highest chance; equal chances rank by id.  Without any row to learn
    from, every chance is 0.
    """
    rows = _features(rows)
    known = rows.where(F.col("month_id") <= learn_until).select("features", F.col("i_canceled_next_q").alias("label"))
    asked = rows.where(F.col("month_id") == month_id).select("customerid", "features")
    if known.isEmpty():
        scored = asked.withColumn("risk", F.lit(0.0))
    else:
        model = LogisticRegression(regParam=0.001, probabilityCol="chances").fit(known)
        # Sums differ in their last digits with the order in which tasks end; rounding hides that.
        scored = model.transform(asked).withColumn("risk", F.round(vector_to_array("chances")[1], 6))
    scores = scored.groupBy("customerid").agg(F.max("risk").alias("risk"))
    return numbered(scores, [F.col("risk").desc(), F.col("customerid")], "risk_rank")

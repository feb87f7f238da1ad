"""The days on which contracts give cover, and what follows from them for claims, customers and premiums."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import month_key, normalize_key, parse_ymd
from vantage.operators.intervals import gaps, join_at_own_date, without_overlaps
from vantage.plans.insurance import codes as K
from vantage.plans.insurance.holdings import MONEY_SUM, catalogue_lines
from vantage.plans.insurance.staging import eligible_contracts, open_flag, party_customer_map, policy_number_map
from vantage.sources.catalog import Sources


def contract_numbers(src: Sources) -> DataFrame:
    """``(cont_id, cpz)``: the policy numbers of each eligible contract, its child's before its own."""
    children = policy_number_map(src.cont, src.cont_rltd).withColumnRenamed("cont_acct", "child_acct")
    own = eligible_contracts(src.cont).select("cont_id", "cont_acct").join(children, "cont_id", "left")
    return own.select("cont_id", normalize_key(F.coalesce("child_acct", "cont_acct")).alias("cpz")).distinct()


def cover_spans(src: Sources) -> DataFrame:
    """``(cont_id, prod_id, cont_gen_start_dt, from_dt, to_dt)``: the days on which a version of an eligible contract gives cover.

    A version covers while it is valid, from the day the policy opens and
    until it matures.  A cancelled or missing status ends cover on the day it
    takes effect.
    """
    canceled = F.when(open_flag(F.col("cont_stat_type_ds")) == 0, F.col("cont_stat_start_dt"))
    spans = src.cont_gen.select(
        "cont_id",
        "prod_id",
        "cont_gen_start_dt",
        F.greatest("cont_gen_start_dt", "cont_gen_open_dt").alias("from_dt"),
        F.least("cont_gen_end_dt", "cont_gen_matur_dt", canceled).alias("to_dt"),
    )
    spans = spans.where("from_dt < to_dt").distinct()
    return spans.join(eligible_contracts(src.cont).select("cont_id"), "cont_id", "left_semi")


def claim_cover_check(src: Sources) -> DataFrame:
    """Per policy number and day of occurrence: what was paid, and the version that gave cover on that day.

    Of several, the version that started last decides, then the greater
    contract and product.  Claims are summed per number and day first, so a
    fleet policy has no more rows than days.
    """
    numbers = contract_numbers(src)
    claims = src.claim_feed.withColumn("occurred_dt", parse_ymd("d_vzniku_pu")).where("occurred_dt IS NOT NULL").distinct()
    claims = claims.groupBy("cpz", "occurred_dt").agg(F.coalesce(F.sum("plnenie"), F.lit(0)).cast(MONEY_SUM).alias("payout"))
    spans = numbers.where("cpz IS NOT NULL").join(cover_spans(src), "cont_id")
    spans = without_overlaps(spans, "cpz", "from_dt", "to_dt", [F.unix_date("cont_gen_start_dt"), F.col("cont_id"), F.col("prod_id")])
    checked = join_at_own_date(claims, spans, "cpz", "occurred_dt", "from_dt", "to_dt")
    known = numbers.select("cpz").distinct().withColumn("known", F.lit(True))
    outcome = F.when(F.col("cont_id").isNotNull(), "covered").when(F.col("known"), "not covered").otherwise("unknown")
    return checked.join(known, "cpz", "left").select(
        "cpz", "occurred_dt", "payout", outcome.alias("outcome"), "cont_id", "cont_gen_start_dt", "prod_id"
    )


def cover_gaps(src: Sources, dates: RunDates) -> DataFrame:
    """Per customer, every unbroken run of days up to D without cover since the first policy."""
    customers = party_customer_map(src.party, src.party_rltd, dates).select("customerid", "party_id").distinct()
    held = src.party_cont.where(F.col("party_role_cd") == K.ROLE_HOLDER).join(customers, "party_id")
    covered = held.join(cover_spans(src).select("cont_id", "from_dt", "to_dt").distinct(), "cont_id").select(
        "customerid",
        F.greatest("party_cont_start_dt", "from_dt").alias("from_dt"),
        F.least("party_cont_end_dt", "to_dt").alias("to_dt"),
    )
    return gaps(covered, "customerid", "from_dt", "to_dt", F.lit(dates.as_of))


def _by_month(spans: DataFrame, first: date, last: date) -> DataFrame:
    """``spans`` once per month they have days in between ``first`` and ``last``, with ``month_id`` and ``days``."""
    rows = spans.withColumn("from_dt", F.greatest("from_dt", F.lit(first)))
    rows = rows.withColumn("to_dt", F.least("to_dt", F.lit(last + timedelta(days=1)))).where("from_dt < to_dt")
    months = F.sequence(F.trunc("from_dt", "month"), F.date_sub("to_dt", 1), F.expr("INTERVAL 1 MONTH"))
    rows = rows.withColumn("month", F.explode(months))
    days = F.datediff(F.least("to_dt", F.add_months("month", 1)), F.greatest("from_dt", "month"))
    return rows.select(*spans.columns, "month", month_key("month").alias("month_id"), days.alias("days"))


def earned_premium(src: Sources, first: date, last: date) -> DataFrame:
    """Per month and product line: contracts in cover, their days of cover, and the premium earned on those days.

    A day earns the largest yearly premium valid on it, divided by the days of
    its year.  Versions and premiums are cut into disjoint spans per contract
    and matched where they overlap; nothing is listed day by day.
    """
    spans = cover_spans(src).select("cont_id", "prod_id", "from_dt", "to_dt")
    cover = without_overlaps(spans, "cont_id", "from_dt", "to_dt", [F.col("prod_id")])
    cover = cover.join(catalogue_lines(src.prod_category, "prod_id"), "prod_id").drop("prod_id")
    held = _by_month(cover, first, last).groupBy("month_id", "product_line", "cont_id").agg(F.sum("days").alias("days"))
    held = held.groupBy("month_id", "product_line").agg(
        F.count("*").alias("n_contracts"), F.sum("days").cast("bigint").alias("contract_days")
    )

    prices = src.cont_val.where((F.col("meas_cd") == K.YEARLY_PREMIUM) & F.col("cont_val_am").isNotNull()).select(
        "cont_id", "cont_val_am", F.col("cont_val_start_dt").alias("since"), F.col("cont_val_end_dt").alias("until")
    )
    prices = without_overlaps(prices.distinct(), "cont_id", "since", "until", [F.col("cont_val_am") * 100])
    priced = cover.join(prices, "cont_id").where("since < to_dt AND from_dt < until").select(
        "product_line", "cont_val_am", F.greatest("from_dt", "since").alias("from_dt"), F.least("to_dt", "until").alias("to_dt")
    )
    year = F.when(F.dayofyear(F.last_day(F.make_date(F.year("month"), F.lit(12), F.lit(1)))) == 366, 366.0).otherwise(365.0)
    earned = _by_month(priced, first, last).groupBy("month_id", "product_line")
    earned = earned.agg(F.sum(F.col("cont_val_am").cast("double") * F.col("days") / year).alias("earned"))
    return held.join(earned, ["month_id", "product_line"], "left").select(
        "month_id", "product_line", "n_contracts", "contract_days", F.coalesce("earned", F.lit(0.0)).alias("earned_premium")
    )

"""Where the risk of insured homes accumulates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import flag, parse_ymd
from vantage.plans.insurance import roles
from vantage.plans.insurance.details import DetailFeeds
from vantage.plans.insurance.holdings import MONEY_SUM


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def postcode_regions(postcodes: DataFrame, regions: DataFrame) -> DataFrame:
    """``(zip, region)``: every named region that a postcode's municipalities lie in."""
    named = regions.where(F.col("nazov_oblasti").isNotNull())
    places = postcodes.join(named, F.col("code_municipality") == F.col("kod_obce"))
    return places.select("zip", F.col("nazov_oblasti").alias("region")).distinct()


def payouts_per_number(claim_feed: DataFrame, dates: RunDates) -> DataFrame:
    """``(cpz, payout)`` of claims that occurred in the year up to D; exact repeats count once."""
    last_year = (F.lit(f"{dates.month(-12):%Y%m%d}"), F.lit(f"{dates.as_of:%Y%m%d}"))
    occurred = F.col("d_vzniku_pu")
    rows = claim_feed.where((occurred > last_year[0]) & (occurred <= last_year[1]) & parse_ymd(occurred).isNotNull())
    return rows.distinct().groupBy("cpz").agg(F.sum("plnenie").alias("payout"))


def home_exposure(staged: DataFrame, feeds: DetailFeeds, claim_feed: DataFrame, dates: RunDates) -> DataFrame:
    """Per region and home type: insured homes in force at D, those with liability cover, area, premium and payouts.

    A policy with homes in several regions, or of several types, belongs to
    each of these groups and counts once in each.  Its area, premium and
    payouts are therefore summed per policy number first, and only then added
    up per group.  Homes whose postcode leads to no region form a group.
    """
    contracts = roles.in_force(staged, dates).select("cont_acct", "cont_id", "premium").distinct()
    premiums = contracts.groupBy("cont_acct", "cont_id").agg(F.max("premium").alias("premium"))
    policies = premiums.groupBy(F.col("cont_acct").alias("cpz")).agg(F.sum("premium").alias("premium"))

    regions = postcode_regions(feeds.postcodes, feeds.regions)
    homes = feeds.homes.join(regions, F.col("region_ins_reality") == F.col("zip"), "left")
    members = homes.groupBy("region", "house_ins_type", "cpz").agg(F.max(flag(F.col("flg_liability") == 1)).alias("liable"))
    areas = feeds.areas.groupBy("cpz").agg(F.sum("m2").alias("area_m2"))
    rows = members.join(policies, "cpz").join(areas, "cpz", "left")
    rows = rows.join(payouts_per_number(claim_feed, dates), "cpz", "left")
    return rows.groupBy("region", "house_ins_type").agg(
        F.count("*").alias("n_policies"),
        F.sum("liable").cast("bigint").alias("n_liability"),
        *(_money(F.sum(c)).alias(c) for c in ("area_m2", "premium", "payout")),
    )

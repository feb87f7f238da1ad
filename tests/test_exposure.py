"""Insured homes per region and type, on policies made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from vantage.config import RunDates
from vantage.plans.insurance.details import DetailFeeds
from vantage.plans.insurance.exposure import home_exposure
from vantage.sources.schemas import SCHEMAS

D = RunDates()
SINCE, UNTIL = date(2023, 1, 1), date(2025, 1, 1)


def test_a_policy_counts_once_in_each_of_its_groups(spark):
    staged = spark.createDataFrame(
        [
            # Policy a is held by two customers and has a second contract; c has ended.
            (1, 10, "a", 1, None, SINCE, UNTIL, Decimal(100)), (2, 10, "a", 1, None, SINCE, UNTIL, Decimal(100)),
            (1, 11, "a", 1, None, SINCE, UNTIL, Decimal(7)), (3, 12, "b", 1, None, SINCE, UNTIL, None),
            (3, 13, "c", 1, None, SINCE, D.as_of, Decimal(50)), (3, 14, "no home", 1, None, SINCE, UNTIL, Decimal(50)),
        ],
        "customerid long, cont_id long, cont_acct string, active int, canceled_dt date, start_dt date, end_dt date, premium decimal(18,2)",
    )
    homes = [
        ("a", 1, "west", 1), ("a", 1, "west", 0), ("a", 1, "border", 0), ("a", 2, "east", None),
        ("b", 1, "nowhere", 0), ("b", 1, None, 1), ("c", 1, "west", 1), ("d", 1, "west", 1),
    ]
    zips = [("west", "w"), ("east", "e"), ("border", "w"), ("border", "e"), ("border", "e"), ("west", "?"), ("nowhere", "n")]
    feeds = DetailFeeds(
        homes=spark.createDataFrame(homes, "cpz string, house_ins_type int, region_ins_reality string, flg_liability int"),
        areas=spark.createDataFrame([("a", Decimal(40)), ("a", Decimal(40)), ("b", None)], "cpz string, m2 decimal(18,2)"),
        postcodes=spark.createDataFrame(zips, "zip string, code_municipality string"),
        regions=spark.createDataFrame([("w", "West"), ("e", "East"), ("n", None)], "kod_obce string, nazov_oblasti string"),
    )
    days = ["20230630", "20230701", "20240630", "20240701", "20240230", None]
    claims = [("a", day, None, None, Decimal(10 ** i), None, None, datetime(2024, 7, 1)) for i, day in enumerate(days)]
    feed = spark.createDataFrame(claims * 2, SCHEMAS["claim_feed"])
    got = {tuple(r)[:2]: tuple(map(int, r[2:])) for r in home_exposure(staged, feeds, feed, D).collect()}
    a = (80, 107, 110)
    assert got == {("West", 1): (1, 1, *a), ("East", 1): (1, 0, *a), ("East", 2): (1, 0, *a), (None, 1): (1, 1, 0, 0, 0)}

"""Stored tables survive reruns without rows, empty feeds and replayed batches; keys stay off the disk."""

from __future__ import annotations

import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.protect import protect_column, unprotect_column
from vantage.plans.insurance import feeds, roles
from vantage.plans.insurance.detail_queries import drift
from vantage.plans.insurance.details import life_person_links
from vantage.sources import keyed
from vantage.sources.keyed import KeyedTable
from vantage.sources.schemas import SCHEMAS
from vantage.sources.sinks import write_partitions
from vantage.streaming import feeds as streams

D = RunDates()


def test_a_rerun_without_links_clears_its_date(spark, scratch_dir):
    path = f"{scratch_dir}/links"
    links = spark.createDataFrame([("a", 1), ("b", 2)], "cont_acct string, customerid bigint")
    earlier = D.with_as_of(D.month(-1))
    for dates in (earlier, D):
        roles.store_links(links, dates, path)
    roles.store_links(links.where("customerid > 5"), D, path)
    assert {r.as_of_dt for r in roles.read_links(spark, path).collect()} == {earlier.as_of}


def test_empty_feeds_give_empty_tables(spark, scratch_dir):
    for name, run in (
        ("claim_feed", streams.claims_stream_monthly),
        ("claim_feed", streams.claims_stream_dedup),
        ("cancel_feed", streams.cancel_stream_upsert),
    ):
        path = f"{scratch_dir}/{run.__name__}"
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
        source = streams.stream_source(spark, f"{path}/{name}.parquet", SCHEMAS[name])
        assert run(spark, source, streams.StreamPaths(f"{path}/run")).count() == 0


def test_a_replayed_batch_changes_nothing(spark, scratch_dir):
    feed = "kod_cislo_zmluvy string, d_storna string, feed_cd string, load_ts timestamp"
    rows = [("1", "20240101", "PZP", datetime(2024, 1, 2)), ("1", "20240105", "PZP", datetime(2024, 1, 9))]
    rows = spark.createDataFrame(rows, feed)
    table = streams.latest_cancellations(spark, rows, streams.StreamPaths(scratch_dir))
    handle = streams.upsert_batch(table)
    for i in (0, 1, 1, 0):
        handle(rows.where(F.dayofmonth("load_ts") == (2, 9)[i]), i)
    assert [tuple(r)[2:] for r in table.read().collect()] == [(date(2024, 1, 5), datetime(2024, 1, 9))]


def _largest(df):
    return df.groupBy("k").agg(F.max("v").alias("v"))


def test_merges_equal_one_grouping_of_all_rows(spark, scratch_dir):
    rng = random.Random(2)
    table, merged = KeyedTable(spark, f"{scratch_dir}/t", "k string, v int", ("k",), _largest), []
    assert table.read().count() == 0
    for n in (40, 0, 3, 1, 60):
        rows = [(rng.choice([None, *"abcdefghij"]) and str(rng.randrange(99)), rng.randrange(1000)) for _ in range(n)]
        merged += rows
        table.merge(spark.createDataFrame(rows, "k string, v int"))
        want = {k: max(v for x, v in merged if x == k) for k, _ in merged}
        assert {tuple(r) for r in table.read().collect()} == set(want.items())


def test_a_stop_in_mid_merge_leaves_the_version_before(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, f"{scratch_dir}/t", "k string, v int", ("k",), _largest)
    rows = lambda v: spark.createDataFrame([(str(i), v) for i in range(100)], "k string, v int")
    table.merge(rows(1))

    def half(df, path, columns):
        write_partitions(df.where("range < 32"), path, columns)
        raise KeyboardInterrupt

    with monkeypatch.context() as stop:
        stop.setattr(keyed, "write_partitions", half)
        with pytest.raises(KeyboardInterrupt):
            table.merge(rows(2))
    assert {r.v for r in table.read().collect()} == {1}
    table.merge(rows(3))
    assert [r.v for r in table.read().collect()] == [3] * 100


def test_the_key_reaches_no_plan_and_no_file(spark):
    key = b"0123456789abcdef"
    df = spark.createDataFrame([("17",)], "k string")
    tokens = protect_column(df, "k", key)
    assert unprotect_column(tokens, "k", key).first().k == "17"
    plan = tokens._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex().upper() not in plan.upper()
    folder = spark.sparkContext._temp_dir
    assert not any(key in open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder))


def test_the_claim_window_reaches_the_scan(spark, sf0001):
    claims = spark.read.schema(SCHEMAS["claim_feed"]).parquet(os.path.join(sf0001, "claim_feed.parquet"))
    recent = feeds.recent_claims(claims, D)
    assert "GreaterThanOrEqual(d_vzniku_pu,20240531)" in recent._jdf.queryExecution().toString()
    parsed = feeds.parse_claim_dates(claims)
    inside = [F.col(c).between("2024-06-01", "2024-06-30") for c in ("occurred_dt", "reviewed_dt")]
    assert recent.count() == parsed.where(inside[0] & inside[1]).count()


def test_persons_are_linked_by_birth_number(spark):
    persons = spark.createDataFrame(
        [
            ("p1", "Life Assured", "M", "0102030004", 9),
            ("p1", "Life Assured", "M", "0102030004", None),
            ("p1", "Payer", "C", None, None),
            ("p2", "Life Assured", "F", "102030004", 1),
            ("p2", "LIFE ASSURED", "F", "0102030004", 1),
            ("p3", "Life Assured", "F", "5", None),
            ("p3", "Payer", "F", "5", None),
        ],
        "cpz string, person_type string, sex string, ni_number string, customerid bigint",
    )
    known = spark.createDataFrame([("0102030004", 1), ("5", 2)], "party_indiv_rc string, customerid bigint")
    assert sorted(map(tuple, life_person_links(persons, known).collect())) == [("p1", 1, 1), ("p3", 2, 0)]


def test_drift_compares_calendar_months(spark):
    history = spark.createDataFrame(
        [(202312, 1, 0), (202312, 1, 0), (202312, 2, 4), (202401, 2, 6), (202401, 3, 0), (202403, 3, 1)],
        "month_id int, customerid bigint, C_x bigint",
    )
    got = sorted(tuple(r) for r in drift(history).collect())
    assert got == [
        (202312, "c_x", 3, 1 / 3, 4 / 3, 4.0, None, None, None),
        (202401, "c_x", 2, 0.5, 3.0, 6.0, 4 / 3, 1, 1),
        (202403, "c_x", 1, 1.0, 1.0, 1.0, None, None, None),
    ]


def test_drift_of_a_month_with_many_values(spark):
    rng = random.Random(9)
    values = {month: [rng.choice([0, rng.randrange(10**6)]) for _ in range(n)] for month, n in ((202311, 3000), (202312, 101), (202401, 1))}
    rows = [(month, i, v, 1) for month, all_ in values.items() for i, v in enumerate(all_)]
    got = {(r.month_id, r.feature): r for r in drift(spark.createDataFrame(rows, "month_id int, customerid bigint, v int, w int")).collect()}
    assert len(got) == 6
    for month, all_ in values.items():
        row = got[month, "v"]
        want = min(v for v in all_ if 100 * sum(x <= v for x in all_) >= 99 * len(all_))
        assert (row.p99, row.n_rows, row.share_nonzero) == (want, len(all_), sum(v != 0 for v in all_) / len(all_))
        assert row.mean_value == pytest.approx(sum(all_) / len(all_)) and got[month, "w"].p99 == 1

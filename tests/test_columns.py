"""Column expressions on small hand-built rows, including the odd cases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from vantage.config import RunDates, shift_months
from vantage.functions.columns import (
    birth_number_age,
    guarded_ratio,
    month_end_shift,
    normalize_key,
    overlap_days,
    parse_ymd,
    strict_greatest,
    strict_least,
)


def test_normalize_key_examples(spark):
    rows = [("123-456-7",), ("123456789-01",), ("1234567890-1",), ("12-34",), (None,), ("0001234567 ",), ("IA12",)]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(normalize_key("k")).collect()]
    assert got == ["1234567", "123456789", "1234567890", "12-34", None, "0001234567 ", "IA12"]
    twice = [r[0] for r in df.select(normalize_key(normalize_key("k"))).collect()]
    assert twice == got


def test_parse_ymd_never_raises(spark):
    df = spark.createDataFrame([("20240615",), ("20240230",), ("00000000",), ("",), (None,), ("2024061",), ("2024-06-1",)], "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    assert got == [date(2024, 6, 15), None, None, None, None, None, None]


def test_month_end_shift_keeps_month_ends(spark):
    df = spark.createDataFrame([(date(2024, 4, 30),), (date(2024, 6, 30),), (date(2024, 3, 15),), (date(2024, 3, 31),)], "d date")
    got = [r[0] for r in df.select(month_end_shift("d", -1)).collect()]
    assert got == [date(2024, 3, 31), date(2024, 5, 31), date(2024, 2, 15), date(2024, 2, 29)]
    assert shift_months(date(2024, 6, 30), -1) == date(2024, 5, 31)
    assert shift_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert RunDates().cap == 1096


def test_strict_extremes_are_null_when_an_input_is_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (3, None)], "a int, b int")
    rows = df.select(strict_least("a", "b"), strict_greatest("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(1, 2), (None, None), (None, None)]


def test_birth_number_age_uses_year_only_and_wraps(spark):
    # Made-up birth numbers for the test.
    df = spark.createDataFrame([("1401011234",), ("1301011234",), ("0801011234",), ("6101011234",), ("6001011234",), ("x1",), (None,)], "rc string")
    got = [r[0] for r in df.select(birth_number_age("rc", date(2026, 6, 30))).collect()]
    assert got == [12, 13, 18, 65, 66, None, None]


def test_overlap_days_can_be_negative(spark):
    df = spark.createDataFrame([(date(2024, 5, 21), date(2024, 6, 3)), (date(2024, 1, 1), date(2024, 2, 1)), (date(2024, 6, 1), None)], "s date, e date")
    got = [r[0] for r in df.select(overlap_days("s", "e", date(2024, 5, 31), date(2024, 6, 30))).collect()]
    assert got == [3, -120, None]


def test_guarded_ratio_has_no_zero_division(spark):
    df = spark.createDataFrame([(10, 4), (5, 0), (5, None)], "n int, d int")
    assert [r[0] for r in df.select(guarded_ratio("n", "d")).collect()] == [2.5, 0.0, 0.0]


def test_window_conventions(spark):
    from vantage.operators.temporal import in_window

    lo, hi = date(2024, 5, 31), date(2024, 6, 30)
    df = spark.createDataFrame([(lo,), (hi,), (date(2024, 6, 10),), (None,)], "d date")
    sel = df.select(*[F.coalesce(in_window("d", lo, hi, c), F.lit(False)) for c in ("left_open", "closed", "open")])
    assert [tuple(r) for r in sel.collect()] == [(False, True, False), (True, True, False), (True, True, True), (False, False, False)]


def test_quarantine_and_clean_rows_are_stored_apart(spark, tmp_path):
    from vantage.plans.insurance.feeds import split_feeds
    from vantage.sources.schemas import SCHEMAS

    # Made-up feed rows with good, empty, impossible and missing date text.
    claims = spark.createDataFrame(
        [("1", "20240101", "", None, None, None, None, None), ("2", "20240101", "20240102", "20240103", None, None, None, None)],
        SCHEMAS["claim_feed"],
    )
    cancels = spark.createDataFrame([("1", "00000000", "PZP", None), ("2", "20240301", "PZP", None)], SCHEMAS["cancel_feed"])
    q = split_feeds(claims, cancels, str(tmp_path))
    assert sorted((r.feed, r.key_text, r.bad_columns) for r in q.collect()) == [("cancel", "1", "d_storna"), ("claims", "1", "dat_hlasenia_pu")]
    clean = spark.read.parquet(str(tmp_path / "claims_clean")).collect()
    assert [r.cpz for r in clean] == ["2"] and clean[0].reviewed_dt is not None
    assert [r.kod_cislo_zmluvy for r in spark.read.parquet(str(tmp_path / "cancel_clean")).collect()] == ["2"]

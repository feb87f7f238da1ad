"""The monthly job on a tiny made-up warehouse: the rules that change results, and reruns."""

from __future__ import annotations

import os

import pytest

import tiny
from vantage.config import RunDates
from vantage.plans.insurance import monthly, roles, staging
from vantage.sources.catalog import load_sources

D = RunDates()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return tiny.write(spark, str(tmp_path_factory.mktemp("tiny")))


@pytest.fixture(scope="module")
def features(spark, folder):
    out = monthly.insurance_features(load_sources(spark, folder), D)
    return {r.customerid: r for r in out.collect()}, out.columns


def test_one_row_per_spine_customer_in_order(features):
    rows, cols = features
    assert sorted(rows) == [1, 2]
    assert len(cols) == 141 and cols[:2] == ["month_id", "customerid"] and cols[-1] == "i_life_assured_ins"
    assert tuple(cols) == monthly.FEATURE_COLUMNS


def test_claims_fan_out_active_counts(features):
    r = features[0][1]
    # Policy 100 appears twice (two different claims), 101 has ended, 102 and 103 once each.
    assert r.c_active_ins == 4
    # The two identical claims of policy 102 collapse into one fact row.
    assert r.c_event_ins_m == 3
    assert r.c_claim_denied_ins_m == 1
    assert r.c_payout_ins_m == 2 and float(r.sum_payout_ins_m) == 300.0


def test_end_features_take_cap_when_sides_differ(features):
    r = features[0][1]
    assert r.day_end_ins == D.cap and r.recency_end_ins == D.cap


def test_regular_expenses_count_is_presence(features):
    assert features[0][1].c_reg_expenses_ins == 1


def test_feed_cancellation_keeps_policy_active(features):
    r = features[0][1]
    assert r.c_canceled_total_ins == 1 and r.recency_canceled_ins == 15


def test_customer_without_facts(features):
    r = features[0][2]
    assert r.c_active_ins == 0 and r.c_total_ins == 0 and float(r.sum_payment_year_ins) == 0
    assert r.recency_start_ins == D.cap and r.day_end_ins == D.cap and r.d_end_mtpl_ins == D.cap
    assert r.avg_c_person_ins == 0.0


def test_rerun_of_a_month_replaces_it(spark, folder, tmp_path):
    src = load_sources(spark, folder)
    path = str(tmp_path / "features")
    monthly.backfill(src, [monthly.month_dates(D, -1), D], path)
    first = sorted(tuple(r) for r in monthly.read_history(spark, path).collect())
    monthly.run_month(src, D, path)
    again = sorted(tuple(r) for r in monthly.read_history(spark, path).collect())
    assert first == again
    assert len(again) == 3  # month -1 has one spine customer, month 0 two.


def test_history_reads_stored_months(spark, folder, tmp_path):
    src = load_sources(spark, folder)
    path = str(tmp_path / "features")
    monthly.backfill(src, [monthly.month_dates(D, -1), D], path)
    hist = monthly.read_history(spark, path)
    prev = {r.customerid: r.c_active_ins for r in monthly.prev_month(hist, D).collect()}
    # In May the June claims lie outside the window, so policy 100 counts once: 100, 102 and 103.
    assert prev == {1: 3}


def test_protection_round_trip_and_wrong_key(spark, folder):
    from vantage.functions.protect import protect_column, rekey_protected, unprotect_column

    staged = staging.staged_contracts(load_sources(spark, folder), D).select("cont_id", "cont_acct")
    key, other = b"k" * 32, b"o" * 32
    tokens = protect_column(staged, "cont_acct", key)
    rows = tokens.collect()
    assert all(r.cont_acct and "0000000" not in r.cont_acct for r in rows)
    back = sorted(tuple(r) for r in unprotect_column(tokens, "cont_acct", key).collect())
    assert back == sorted(tuple(r) for r in staged.collect())
    with pytest.raises(Exception):
        unprotect_column(tokens, "cont_acct", other).collect()
    # Made-up dashed numbers: rekeying gives the token of the normalised number.
    dashed = spark.createDataFrame([(1, "123-456-7"), (2, "1234567")], "cont_id int, cont_acct string")
    re = {r.cont_id: r.cont_acct for r in rekey_protected(protect_column(dashed, "cont_acct", key), "cont_acct", key).collect()}
    assert re[1] == re[2]


def test_role_flags(spark, folder):
    src = load_sources(spark, folder)
    staged = staging.staged_contracts(src, D)
    life = roles.role_flag(roles.life_assured_links(src, D), staged, D, "i_life_assured_ins").collect()
    key = roles.role_flag(roles.company_paid_links(src, D), staged, D, "i_key_employee_ins").collect()
    assert [(r.customerid, r.i_life_assured_ins) for r in life] == [(1, 1)]
    assert [(r.customerid, r.i_key_employee_ins) for r in key] == [(1, 1)]


def test_link_store_replaces_a_rerun_date(spark, folder, tmp_path):
    src = load_sources(spark, folder)
    path = str(tmp_path / "links")
    for d in (D, monthly.month_dates(D, -1), D):
        roles.store_links(roles.life_assured_links(src, d), d, path)
    rows = roles.read_links(spark, path).collect()
    assert len(rows) == 2 and len({r.as_of_dt for r in rows}) == 2

"""Streaming jobs: results equal batch answers, ignore batch order and survive restarts."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from vantage.sources.schemas import SCHEMAS
from vantage.streaming import feeds as S

# Made-up claim rows: repeats, a trailing-space variant, a bad date and a row delivered too late.
CLAIMS = [
    ("0000000001", "20240601", "20240602", "20240603", Decimal("10.00"), "Likvidny", "Poistenie skiel", datetime(2024, 6, 4)),
    ("0000000001", "20240601", "20240602", "20240603", Decimal("10.00"), "Likvidny", "Poistenie skiel", datetime(2024, 6, 4)),
    ("0000000001", "20240601", "20240602", "20240603", Decimal("10.00"), "Likvidny ", "Poistenie skiel", datetime(2024, 6, 4)),
    ("0000000001", "20240601", "20240615", None, None, None, None, datetime(2024, 7, 31, 23, 59)),
    ("0000000001", "20240601", "20240615", None, Decimal("2.00"), None, None, datetime(2024, 7, 30, 23, 59)),
    ("0000000001", "20240601", "20240615", None, Decimal("5.00"), None, None, datetime(2024, 8, 1)),
    ("0000000002", "20240601", "20240230", None, Decimal("1.00"), None, None, datetime(2024, 6, 4)),
    ("0000000002", "20240501", "20240502", None, Decimal("7.50"), None, None, datetime(2024, 5, 3)),
]
CANCELS = [
    ("0000000001", "20240301", "PZP", datetime(2024, 3, 5)),
    ("0000000001", "20240401", "PZP", datetime(2024, 4, 5)),
    ("0000000001", "20240501", "PZP", datetime(2024, 4, 5)),
    ("0000000001", "20240230", "PZP", datetime(2024, 9, 1)),
    ("0000000001", "20240101", "REGISTER", datetime(2024, 1, 2)),
]


def _feed(spark, folder, name, rows, order):
    """Write ``rows`` as one file per chunk, file names ordering the chunks as ``order`` says."""
    path = os.path.join(folder, f"{name}.parquet")
    chunks = [rows[i::3] for i in range(3)]
    for pos, i in enumerate(order):
        stage = os.path.join(folder, f"stage-{pos}")
        spark.createDataFrame(chunks[i], SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(stage)
    os.makedirs(path, exist_ok=True)
    for pos in range(3):
        src = os.path.join(folder, f"stage-{pos}")
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f), os.path.join(path, f"{pos:03d}-{f}"))
    return path


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def _run(spark, tmp_path, name, rows, order, job):
    folder = str(tmp_path / f"in-{''.join(map(str, order))}")
    path = _feed(spark, folder, name, rows, order)
    source = S.stream_source(spark, path, SCHEMAS[name], files_per_batch=1)
    paths = S.StreamPaths(str(tmp_path / f"out-{''.join(map(str, order))}"))
    return sorted((tuple(r) for r in job(spark, source, paths).collect()), key=_order), paths


def test_monthly_counts_ignore_order_and_split_late_rows(spark, tmp_path):
    a, paths = _run(spark, tmp_path, "claim_feed", CLAIMS, (0, 1, 2), S.claims_stream_monthly)
    b, _ = _run(spark, tmp_path, "claim_feed", CLAIMS, (2, 0, 1), S.claims_stream_monthly)
    assert a == b
    got = {(r[0], r[1]): (r[2], float(r[3])) for r in a}
    # June rows of policy 1: three on time; 31 July 23:59 and 1 August are both past 31 July 00:00, so late.
    assert got[("0000000001", 202406)] == (4, 32.0)
    assert got[("0000000002", 202405)] == (1, 7.5)
    assert ("0000000002", 202402) not in got
    assert S.too_late_rows(spark, paths).count() == 2


def test_dedup_keeps_each_distinct_row_once(spark, tmp_path):
    a, _ = _run(spark, tmp_path, "claim_feed", CLAIMS, (0, 1, 2), S.claims_stream_dedup)
    b, _ = _run(spark, tmp_path, "claim_feed", CLAIMS, (1, 2, 0), S.claims_stream_dedup)
    assert a == b
    assert len(a) == len(set(CLAIMS)) == 7


def test_upsert_keeps_latest_delivery(spark, tmp_path):
    a, _ = _run(spark, tmp_path, "cancel_feed", CANCELS, (0, 1, 2), S.cancel_stream_upsert)
    b, _ = _run(spark, tmp_path, "cancel_feed", CANCELS, (2, 1, 0), S.cancel_stream_upsert)
    assert a == b
    got = {(r[0], r[1]): r[2].isoformat() for r in a}
    assert got == {("0000000001", "PZP"): "2024-05-01", ("0000000001", "REGISTER"): "2024-01-01"}


def test_restart_from_checkpoint_does_not_double(spark, tmp_path):
    folder = str(tmp_path / "restart")
    path = _feed(spark, folder, "claim_feed", CLAIMS, (0, 1, 2))
    paths = S.StreamPaths(str(tmp_path / "restart-out"))
    first = S.claims_stream_monthly(spark, S.stream_source(spark, path, SCHEMAS["claim_feed"], 1), paths).collect()
    # A second start finds everything committed in the checkpoint and processes nothing again.
    second = S.claims_stream_monthly(spark, S.stream_source(spark, path, SCHEMAS["claim_feed"], 1), paths).collect()
    assert sorted(map(tuple, first), key=_order) == sorted(map(tuple, second), key=_order)

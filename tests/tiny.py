"""A tiny made-up warehouse written as parquet tables for pipeline tests."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from vantage.sources.schemas import SCHEMAS

OPEN = date(9999, 12, 31)
SINCE = date(2020, 1, 1)


def acct(n: int) -> str:
    return f"{n:010d}"


def tables() -> dict[str, list[tuple]]:
    # Customer 1 holds four policies through insurer party 10; customer 2 is on the spine twice with nothing.
    cont_ids = (100, 101, 102, 103)
    return {
        "party": [(1, 1, 0, "C1"), (2, 1, 0, "C2"), (10, 790, 0, "p10"), (11, 790, 1, "firm")],
        "party_rltd": [(1, 10, 4, SINCE, OPEN)],
        "party_indiv": [(10, "8001011234", SINCE, OPEN, OPEN)],
        "party_cont": [(10, c, 168, SINCE, OPEN) for c in cont_ids] + [(10, 100, 172, SINCE, OPEN), (11, 100, 170, SINCE, OPEN)],
        "cont": [(c, acct(c), 3, None, 790) for c in cont_ids],
        "cont_rltd": [],
        "cont_gen": [
            (100, date(2023, 1, 1), date(2023, 1, 1), date(2025, 1, 1), 1, 1, "Platná", date(2023, 1, 1), SINCE, OPEN),
            (101, date(2023, 1, 1), date(2023, 1, 1), date(2024, 1, 1), 1, 1, "Platná", date(2023, 1, 1), SINCE, OPEN),
            (102, date(2023, 1, 1), date(2023, 1, 1), date(2026, 1, 1), 2, 1, "Platná", date(2023, 1, 1), SINCE, OPEN),
            (103, date(2023, 2, 1), date(2023, 2, 1), date(2026, 1, 1), 2, 1, "Platná", date(2023, 2, 1), SINCE, OPEN),
        ],
        "cont_val": [
            (100, 30655, Decimal("120.00"), None, SINCE, OPEN),
            (100, 30654, Decimal("10.00"), None, SINCE, OPEN),
            (102, 30655, Decimal("50.00"), None, SINCE, OPEN),
        ],
        "prod_category": [
            (1, "500", 1, 790, "INSURANCE", "Motor", 3200, 3220, None),
            (2, "600", 1, 790, "INSURANCE", "Expenses", 3100, 3120, None),
        ],
        "claim_feed": [
            # Two claims on policy 100 that differ in payout, and two identical claims on policy 102.
            (acct(100), "20240610", "20240611", "20240620", Decimal("100.00"), "Likvidny", "Stret so zverou", datetime(2024, 6, 21)),
            (acct(100), "20240610", "20240611", "20240620", Decimal("200.00"), "Likvidny", "Stret so zverou", datetime(2024, 6, 21)),
            (acct(102), "20240605", "20240606", "20240607", Decimal("0.00"), "Nelikvidny          ", None, datetime(2024, 6, 8)),
            (acct(102), "20240605", "20240606", "20240607", Decimal("0.00"), "Nelikvidny          ", None, datetime(2024, 6, 8)),
        ],
        "cancel_feed": [(acct(103), "20240615", "PZP", datetime(2024, 6, 16))],
        "client_base": [(202406, 1), (202406, 2), (202406, 2), (202405, 1)],
    }


def write(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables().items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

"""Independent SQL statements of what each insurance query returns, for DuckDB.

Each ``<query>.sql`` file states one query's result over views named after
the raw tables, written without the library's code so that tests can compare
the two.  Files that start with ``WITH {staged}`` share the common table
expressions of ``_staged.sql`` (the staged contracts, their cancellation
enrichment and the life-assured links), spliced in by
``load``.  The shared text names its dates as ``{D}`` (as-of date), ``{H}``
(horizon), ``{M1}`` (one month before D, month end kept), ``{CAP}`` (days from
H to D) and ``{MONTH}`` (yyyyMM of D).  They default to D = 2024-06-30 and
H = 2021-06-30; a statement whose first line is ``-- as of: yyyy-mm-dd``
moves D there and H by the same number of months.
"""

from __future__ import annotations

import calendar
import re
from datetime import date
from importlib import resources

DEFAULT_AS_OF = date(2024, 6, 30)
DEFAULT_HORIZON = date(2021, 6, 30)

_SHARED = "_staged"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a statement."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def _month_back(d: date, n: int) -> date:
    y, m = divmod(d.month - 1 - n, 12)
    year, month = d.year + y, m + 1
    last = calendar.monthrange(year, month)[1]
    at_end = d.day == calendar.monthrange(d.year, d.month)[1]
    return date(year, month, last if at_end else min(d.day, last))


def _dates(text: str) -> dict[str, str]:
    as_of = DEFAULT_AS_OF
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- as of:"):
        as_of = date.fromisoformat(first.split(":", 1)[1].strip())
    back = (DEFAULT_AS_OF.year - as_of.year) * 12 + DEFAULT_AS_OF.month - as_of.month
    horizon = _month_back(DEFAULT_HORIZON, back)
    return {
        "{D}": as_of.isoformat(),
        "{H}": horizon.isoformat(),
        "{M1}": _month_back(as_of, 1).isoformat(),
        "{CAP}": str((as_of - horizon).days),
        "{MONTH}": str(as_of.year * 100 + as_of.month),
    }


def _shared(prefix: str = "", as_of: str | None = None) -> str:
    """The shared expressions, their names prefixed and their dates set when asked."""
    text = "\n".join(line for line in _read(_SHARED).splitlines() if not line.startswith("--")).strip()
    if prefix:
        names = re.findall(r"^(\w+) AS \(", text, flags=re.M)
        for n in sorted(names, key=len, reverse=True):
            text = re.sub(rf"\b{n}\b", prefix + n, text)
    if as_of:
        for token, value in _dates(f"-- as of: {as_of}").items():
            text = text.replace(token, value)
    return text


def load(name: str) -> str:
    """The complete statement for query ``name``, shared expressions spliced in and dates filled.

    ``{staged}`` splices the shared expressions at the statement's dates;
    ``{staged:p_:yyyy-mm-dd}`` splices a copy whose names start with ``p_``
    at that as-of date, so one statement can read several months.
    """
    text = _read(name)
    for prefix, as_of in re.findall(r"\{staged:(\w+):([0-9-]+)\}", text):
        text = text.replace(f"{{staged:{prefix}:{as_of}}}", _shared(prefix, as_of))
    if "{staged}" in text:
        text = text.replace("{staged}", _shared())
    for token, value in _dates(text).items():
        text = text.replace(token, value)
    lines = [line for line in text.strip().splitlines() if not line.startswith("-- as of:")]
    return "\n".join(lines).rstrip(";")

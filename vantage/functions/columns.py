"""Column expressions shared by every job.

All are built from native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: date) -> Column:
    return F.lit(d)


# ---------------------------------------------------------------- NULL-strict extremes


def strict_least(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Smaller of two values, NULL when either is NULL (the built-in skips NULLs)."""
    a, b = col(a), col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def strict_greatest(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Larger of two values, NULL when either is NULL."""
    a, b = col(a), col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


# ---------------------------------------------------------------- dates


def month_end_shift(d: ColumnOrName, n: int) -> Column:
    """Shift a date by ``n`` months; a month end maps to the target month's end.

    Spark's ``add_months`` keeps the day number (04-30 minus one month is
    03-30), which would move every trailing window that starts at a month end.
    """
    d = col(d)
    shifted = F.add_months(d, n)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def month_key(d: ColumnOrName) -> Column:
    """Integer ``yyyyMM`` of a date."""
    d = col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def parse_ymd(s: ColumnOrName) -> Column:
    """Parse ``yyyyMMdd`` text strictly: exactly eight digits forming a real date.

    NULL, empty text, ``00000000`` or ``20240230`` give NULL, never an error.
    """
    s = col(s)
    return F.when(
        (F.length(s) == 8) & s.rlike("^[0-9]{8}$"),
        F.try_to_date(s, "yyyyMMdd"),
    )


def is_bad_ymd(s: ColumnOrName) -> Column:
    """True for non-NULL text that is not a real ``yyyyMMdd`` date."""
    s = col(s)
    return s.isNotNull() & parse_ymd(s).isNull()


def valid_at(start: ColumnOrName, end: ColumnOrName, d: date | Column) -> Column:
    """Half-open validity ``start <= d < end``; a NULL bound fails."""
    d = d if isinstance(d, Column) else F.lit(d)
    return (col(start) <= d) & (col(end) > d)


def overlap_days(start: ColumnOrName, end: ColumnOrName, lo: date, hi: date) -> Column:
    """Days of ``[start, end)`` inside ``[lo, hi]``, from the later start to the earlier end.

    NULL when a bound is NULL; negative when the span ends before ``lo``.
    """
    return F.datediff(strict_least(end, F.lit(hi)), strict_greatest(start, F.lit(lo)))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def guarded_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or NULL."""
    num, den = col(num), col(den)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(
        num.cast("double") / den.cast("double")
    )


# ---------------------------------------------------------------- keys


def normalize_key(c: ColumnOrName) -> Column:
    """Normalise a policy number by the 1-based position of its first dash.

    No dash: unchanged.  Dash at 4 (``ddd-ddd-dddd``): every dash removed.
    Dash at 10 or 11 (``<number>-NN``): the text before the first dash.
    Anything else, including NULL, is returned unchanged.
    """
    # Three characters before the first dash: a grouped number.  Nine or ten: a number with a suffix.
    text = col(c)
    whole = F.regexp_replace(text, r"(?s)^([^-]{9,10})-.*$", "$1")
    return F.when(text.rlike("^[^-]{3}-"), F.translate(text, "-", "")).otherwise(whole)


def is_clean_key(c: ColumnOrName) -> Column:
    """Exactly ten ASCII digits."""
    c = col(c)
    return (F.length(c) == 10) & c.rlike("^[0-9]{10}$")


def birth_number_age(rc: ColumnOrName, as_of: date) -> Column:
    """Age in years at ``as_of``'s year from a birth number's first two digits.

    Birth year is 19yy when yy exceeds the as-of two-digit year, else 20yy.
    Year only, so it wraps at 100; NULL when the prefix is not two digits.
    """
    prefix = F.substring(col(rc), 1, 2)
    yy = F.when(prefix.rlike("^[0-9]{2}$"), prefix.cast("int"))
    century = F.when(yy > F.lit(as_of.year % 100), F.lit(1900)).otherwise(F.lit(2000))
    return (F.lit(as_of.year) - (century + yy)).cast("int")

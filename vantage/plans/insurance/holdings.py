"""Per-customer and per-line summaries of staged contracts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates, month_end
from vantage.functions.columns import normalize_key, parse_ymd, strict_greatest, strict_least
from vantage.operators.aggregates import capped_min, nth_values, sum_if, survivor
from vantage.operators.joins import flag_match, on_spine
from vantage.plans.insurance import codes as K
from vantage.plans.insurance.staging import eligible_contracts, policy_number_map
from vantage.sources.catalog import Sources
from vantage.sources.sinks import materialize

MONEY_SUM = "decimal(28,2)"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def product_line(lvl3: Column | str = "lvl3_category", lvl4: Column | str = "lvl4_category") -> Column:
    """Product line of a catalogue row; NULL for codes outside the ten lines."""
    l3 = F.col(lvl3) if isinstance(lvl3, str) else lvl3
    l4 = F.col(lvl4) if isinstance(lvl4, str) else lvl4
    line = F.when(l4 == K.CARD_TRAVEL_LVL4, F.lit("card_travel")).when(
        (l3 == K.TRAVEL_LVL3) & l4.isNull(), F.lit("travel")
    )
    for name, code in K.LVL3_LINES.items():
        line = line.when(l3 == code, F.lit(name))
    return line


def catalogue_lines(prod_category: DataFrame, key: str = "prod_src_val") -> DataFrame:
    """(key, product_line) for catalogue rows that belong to a line; size-checked broadcast."""
    lines = (
        prod_category.select(key, product_line().alias("product_line"))
        .where(F.col("product_line").isNotNull())
        .groupBy(key)
        .agg(F.min("product_line").alias("product_line"))
    )
    return lines


def before_as_of(df: DataFrame, dates: RunDates) -> DataFrame:
    """Rows signed and started before D: the contracts the monthly features count."""
    d = F.lit(dates.as_of)
    return df.where((F.col("sign_dt") < d) & (F.col("start_dt") < d))


def customer_features_minimal(staged: DataFrame, client_base: DataFrame, dates: RunDates) -> DataFrame:
    """Per spine customer: active policies, their yearly premium, days since the latest start."""
    d = F.lit(dates.as_of)
    active = F.col("active") == 1
    facts = before_as_of(staged, dates).groupBy("customerid").agg(
        sum_if(active).cast("bigint").alias("c_active_ins"),
        F.coalesce(F.sum(F.when(active, F.col("premium"))), zero_money()).cast(MONEY_SUM).alias("sum_payment_year_ins"),
        capped_min(F.datediff(d, F.col("start_dt")), dates.cap).alias("recency_start_ins"),
    )
    spine = client_base.where(F.col("month_id") == dates.month_id).select("customerid").distinct()
    out = on_spine(
        spine,
        "customerid",
        facts,
        {
            "c_active_ins": F.lit(0).cast("bigint"),
            "sum_payment_year_ins": zero_money(),
            "recency_start_ins": F.lit(dates.cap),
        },
    )
    return out.select(F.lit(dates.month_id).alias("month_id"), *out.columns)


def capped_recency(cancellations: DataFrame, dates: RunDates) -> DataFrame:
    """Per customer: days since the latest past cancellation, capped (CAP when none)."""
    days = F.datediff(F.lit(dates.as_of), F.col("canceled_dt"))
    return before_as_of(cancellations, dates).groupBy("customerid").agg(
        capped_min(days, dates.cap, days >= 0).alias("recency_canceled_ins")
    )


def guarded_ratio(staged: DataFrame) -> DataFrame:
    """Per customer: mean yearly premium per active policy, 0 without active policies."""
    active = F.col("active") == 1
    g = staged.groupBy("customerid").agg(
        sum_if(active).cast("bigint").alias("n_active"),
        F.coalesce(F.sum(F.when(active, F.col("premium"))), zero_money()).cast(MONEY_SUM).alias("premium_sum"),
    )
    return g.select(
        "*",
        F.when(F.col("n_active") == 0, F.lit(0.0))
        .otherwise(F.col("premium_sum").cast("double") / F.col("n_active").cast("double"))
        .alias("avg_premium_active"),
    )


def count_distinct(staged: DataFrame) -> DataFrame:
    """Per customer: distinct policy numbers and distinct products.

    ``count_distinct`` is planned as a partial aggregate on (customer, value),
    so a customer holding a large share of all policies is still combined
    map-side instead of gathering its value set in one task.
    """
    return staged.groupBy("customerid").agg(
        F.count_distinct("cont_acct").cast("bigint").alias("c_total_ins"),
        F.count_distinct("prod_src_val").cast("bigint").alias("c_prod_ins"),
    )


def membership_flags(staged: DataFrame, prod_category: DataFrame) -> DataFrame:
    """Flags for products in the non-life and in the leasing subsets of the catalogue."""
    cat = prod_category.select("prod_src_val", "src_syst_dsc", "lvl2_category", "prod_dsc")
    base = staged.select("cont_id", "prod_src_val")
    nonlife = (F.col("src_syst_dsc") == K.NONLIFE_SOURCE) & (F.col("lvl2_category") == K.LVL2_NONLIFE)
    leasing = F.lower(F.col("prod_dsc")).contains("leasing")
    out = flag_match(base, cat, "prod_src_val", "prod_src_val", "i_nonlife", nonlife)
    return flag_match(out, cat, "prod_src_val", "prod_src_val", "leasing", leasing)


def travel_duration(dates: RunDates) -> Column:
    """Days of a short trip inside [M(-1), D], from the later start to the earlier end.

    Only trips shorter than 180 days count; a trip ended before M(-1) yields a
    negative value, which the monthly roll-up later filters out.
    """
    span = F.coalesce(F.datediff("end_dt", "start_dt"), F.lit(0))
    inside = F.datediff(strict_least("end_dt", F.lit(dates.as_of)), strict_greatest("start_dt", F.lit(dates.last_month)))
    return F.when(span < K.TRAVEL_SHORT_TRIP_DAYS, F.coalesce(inside, F.lit(0))).otherwise(F.lit(0))


def interval_overlap(cancellations: DataFrame, prod_category: DataFrame, dates: RunDates) -> DataFrame:
    """Days of each short travel policy's term inside the last month."""
    travel = prod_category.where(
        (F.col("lvl3_category") == K.TRAVEL_LVL3) & F.col("lvl4_category").isNull()
    ).select("prod_src_val")
    rows = before_as_of(cancellations, dates).join(travel.distinct(), "prod_src_val", "left_semi")
    return rows.select("cont_id", "start_dt", "end_dt", travel_duration(dates).cast("int").alias("duration_days"))


def card_tariff_prices(staged: DataFrame, dates: RunDates) -> DataFrame:
    """Prices of the four card-travel tariffs from last month's card-travel instalments."""
    recent = staged.where(
        (F.col("prod_src_val") == K.CARD_TRAVEL_PRODUCT)
        & F.col("start_dt").between(F.lit(dates.last_month), F.lit(dates.as_of))
    )
    picks = {name: (n, distinct) for name, n, distinct in K.CARD_TARIFFS.values()}
    return nth_values(recent, "payment_value", picks)


def product_line_holdings(cancellations: DataFrame, prod_category: DataFrame, dates: RunDates) -> DataFrame:
    """Per customer and line: running, closed and newly opened policies and running premium."""
    d = F.lit(dates.as_of)
    rows = before_as_of(cancellations, dates).join(catalogue_lines(prod_category), "prod_src_val")
    presence = F.col("product_line") == "reg_expenses"
    running = (F.col("active") == 1) & (F.col("end_dt") > d)
    closed = F.col("active") == 0
    opened = (F.col("start_dt") > F.lit(dates.last_month)) & (F.col("start_dt") < d)

    def count(cond: Column) -> Column:
        return sum_if(cond).cast("bigint")

    g = rows.groupBy("customerid", "product_line").agg(
        count(running).alias("c_running"),
        count(closed).alias("c_closed"),
        count(opened).alias("c_opened"),
        F.coalesce(F.sum(F.when(F.col("active") == 1, F.col("premium"))), zero_money()).cast(MONEY_SUM).alias("payment"),
    )
    capped = [
        F.when(presence, F.least(F.col(c), F.lit(1))).otherwise(F.col(c)).cast("bigint").alias(c)
        for c in ("c_running", "c_closed", "c_opened")
    ]
    return g.select("customerid", "product_line", *capped, "payment")


def approx_customers_per_line(staged: DataFrame, prod_category: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per product line (HyperLogLog++), with exact row counts."""
    rows = staged.join(catalogue_lines(prod_category), "prod_src_val")
    return rows.groupBy("product_line").agg(
        F.approx_count_distinct("customerid", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def covered_month_ends(df: DataFrame, start: str, end: str, months: DataFrame) -> DataFrame:
    """Each row once per month end E of ``months`` with ``start <= E < end``, as ``month_id``.

    Rows are expanded into the month ends their validity covers (clipped to
    the calendar's first and last month) and equi-joined to the calendar, so
    no row is compared with every month.  The calendar bounds are a one-row
    aggregate broadcast to every task.
    """
    cal = months.select("month_id").distinct().select(
        "month_id", F.last_day(F.to_date(F.col("month_id").cast("string"), "yyyyMM")).alias("month_end")
    )
    bounds = cal.agg(F.min("month_end").alias("__lo"), F.max("month_end").alias("__hi"))
    first = F.last_day(F.greatest(F.col(start), F.col("__lo")))
    first = F.when(F.col(start) <= first, first)
    last_incl = F.date_sub(F.least(F.col(end), F.date_add(F.col("__hi"), 1)), 1)
    last = F.last_day(F.add_months(F.last_day(last_incl), -1))
    last = F.when(F.last_day(last_incl) == last_incl, last_incl).otherwise(last)
    n = F.months_between(last, first).cast("int")
    expanded = df.crossJoin(F.broadcast(bounds)).where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        *df.columns, first.alias("__first"), n.alias("__n")
    ).where(F.col("__first").isNotNull() & (F.col("__n") >= 0))
    ends = expanded.select(
        *df.columns,
        F.explode(F.sequence(F.lit(0), F.col("__n"))).alias("__k"),
        "__first",
    ).select(*df.columns, F.last_day(F.add_months(F.col("__first"), F.col("__k"))).alias("month_end"))
    keyed = ends.select(*df.columns, (F.year("month_end") * 100 + F.month("month_end")).cast("int").alias("month_id"))
    return keyed.join(cal.select("month_id"), "month_id", "left_semi")


def covered_years(df: DataFrame, start: str, end: str, years: range) -> DataFrame:
    """Rows of ``df`` once for each year on whose last day they are valid, with ``month_id``."""
    ends = F.array(*[F.lit(month_end(100 * y + 12)) for y in years])
    valid = F.filter(ends, lambda e: (F.col(start) <= e) & (F.col(end) > e))
    return df.withColumn("month_end", F.explode(valid)).withColumn("month_id", F.year("month_end") * 100 + 12)


def held_by_line(
    cont: DataFrame, cont_gen: DataFrame, prod_category: DataFrame, cover: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    """``(month_id, cont_id, product_line)``: eligible insurer policies valid at the month ends that ``cover`` finds."""
    versions = cont_gen.select("cont_id", "prod_id", "cont_gen_start_dt", "cont_gen_end_dt").join(
        eligible_contracts(cont).select("cont_id"), "cont_id", "left_semi"
    )
    covered = cover(versions, "cont_gen_start_dt", "cont_gen_end_dt")
    one = survivor(covered, ["month_id", "cont_id"], [F.col("prod_id").desc()])
    lines = catalogue_lines(prod_category, key="prod_id")
    return one.join(lines, "prod_id").select("month_id", "cont_id", "product_line")


def line_premiums(
    held: DataFrame, cont: DataFrame, cont_val: DataFrame, cover: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    """Policies and yearly premium per month and line of ``held``."""
    premiums = (
        cont_val.where(F.col("meas_cd") == K.YEARLY_PREMIUM)
        .join(eligible_contracts(cont).select("cont_id"), "cont_id", "left_semi")
        .select("cont_id", "cont_val_am", "cont_val_start_dt", "cont_val_end_dt")
    )
    prem = (
        cover(premiums, "cont_val_start_dt", "cont_val_end_dt")
        .groupBy("month_id", "cont_id")
        .agg(F.max("cont_val_am").alias("premium"))
    )
    return (
        held.join(prem, ["month_id", "cont_id"], "left")
        .groupBy("month_id", "product_line")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_contracts"),
            F.coalesce(F.sum("premium"), zero_money()).cast(MONEY_SUM).alias("premium"),
        )
    )


def portfolio_by_month(
    cont: DataFrame, cont_gen: DataFrame, cont_val: DataFrame, prod_category: DataFrame, months: DataFrame
) -> DataFrame:
    """For each month end E of ``months``: eligible insurer policies valid at E by line, with premium.

    Versions and premium measures are expanded into the month ends they
    cover (``covered_month_ends``) and matched on ``(month_id, cont_id)``.
    """

    def cover(df: DataFrame, start: str, end: str) -> DataFrame:
        return covered_month_ends(df, start, end, months)

    return line_premiums(held_by_line(cont, cont_gen, prod_category, cover), cont, cont_val, cover)


def loss_ratio(src: Sources, years: range) -> DataFrame:
    """Per year and product line: year-end policies and premium, the year's claim payouts, and their ratio.

    A claim belongs to the year it occurred in and counts once for each line
    that has a policy of its number; exact repeats count once.  Payouts are
    summed per policy number before they meet the policies, so a number with
    very many claims is one row by then.
    """

    def cover(df: DataFrame, start: str, end: str) -> DataFrame:
        return covered_years(df, start, end, years)

    held = materialize(held_by_line(src.cont, src.cont_gen, src.prod_category, cover))
    children = policy_number_map(src.cont, src.cont_rltd).withColumnRenamed("cont_acct", "child_acct")
    numbers = eligible_contracts(src.cont).join(children, "cont_id", "left")
    numbers = numbers.select("cont_id", normalize_key(F.coalesce("child_acct", "cont_acct")).alias("cpz"))
    insured = held.join(numbers, "cont_id").select("month_id", "product_line", "cpz").distinct()
    occurred = F.col("d_vzniku_pu")
    claims = src.claim_feed.where(occurred.between(f"{years[0]}0101", f"{years[-1]}1231")).distinct()
    claims = claims.select("cpz", "plnenie", (F.year(parse_ymd(occurred)) * 100 + 12).alias("month_id"))
    paid = claims.groupBy("month_id", "cpz").agg(F.sum("plnenie").alias("payout"))
    paid = insured.join(paid, ["month_id", "cpz"]).groupBy("month_id", "product_line").agg(F.sum("payout").alias("payout"))
    out = line_premiums(held, src.cont, src.cont_val, cover).join(paid, ["month_id", "product_line"], "left")
    out = out.withColumn("payout", F.coalesce("payout", zero_money()).cast(MONEY_SUM))
    ratio = F.try_divide(F.col("payout").cast("double"), F.col("premium").cast("double")).alias("loss_ratio")
    year = F.floor(F.col("month_id") / 100).cast("int").alias("year")
    return out.select(year, "product_line", "n_contracts", "premium", "payout", ratio)

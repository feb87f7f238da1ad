"""The monthly feature table: current-month aggregates, history reads and the 141 columns.

``customer_month`` rolls the fact rows up per spine customer in one grouped
aggregate, built from feature specs rather than written column by column.
The history reads take the stored feature table (partitioned by
``month_id``) and filter it with literal month keys, so only the needed
partitions are scanned.  ``assemble`` joins everything that is one row per
customer and fixes the names and order; ``run_month`` and ``backfill`` store
months so that later months can read them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.config import RunDates, scratch_path, shift_months
from vantage.functions.columns import flag, strict_greatest, strict_least
from vantage.operators.joins import on_spine
from vantage.plans.insurance import codes as K
from vantage.plans.insurance import details as Dt
from vantage.plans.insurance import facts as Fa
from vantage.plans.insurance import feeds, roles, staging
from vantage.sources.backfill import run_unfinished
from vantage.sources.catalog import Sources
from vantage.sources.sinks import materialize, write_partitions

SUM_MONEY = "decimal(28,2)"

# Fact flag column of each product line.
LINE_FLAG = {
    "travel": "travel_ins",
    "mtpl": "mtpl_ins",
    "casco": "casco_ins",
    "household_property": "household_property_ins",
    "reg_expenses": "reg_expenses_ins",
    "card_travel": "card_travel_ins",
    "accident_vehicle": "drivers_accident_ins",
    "business_risk": "business_risk_ins",
    "risk_life": "risk_life_ins",
    "invest_life": "invest_life_ins",
}
D_END_LINES = ("travel", "mtpl", "casco", "reg_expenses", "card_travel", "business_risk", "risk_life", "invest_life")
RECENCY_LINES = ("travel", "mtpl", "household_property")
NONLIFE_OPEN_LINES = ("travel", "mtpl", "casco", "household_property", "card_travel", "accident_vehicle", "business_risk")


@dataclass(frozen=True)
class Feature:
    """One current-month aggregate: its name, Spark aggregate and kind.

    ``kind`` is ``"sum"`` for additive aggregates (repeated spine rows
    multiply them), ``"cap"`` for recency features (default CAP for customers
    without facts), ``"distinct"`` for a count of distinct non-NULL values of
    ``expr`` and ``"other"`` for maxima, minima, means and ratios.
    """

    name: str
    expr: Column
    kind: str = "other"
    dtype: str = "bigint"


def _c(name: str) -> Column:
    return F.col(name)


def _nvl(name: str, zero=0) -> Column:
    return F.coalesce(_c(name), F.lit(zero))


def month_features(dates: RunDates) -> list[Feature]:
    """The 113 current-month aggregates in output order."""
    cap = F.lit(dates.cap)
    active = _c("active") == 1
    dte, dfs = _c("days_to_end"), _c("days_from_start")
    opened = (F.lit(0) < dfs) & (dfs < F.lit((dates.as_of - dates.last_month).days))
    money0 = F.lit(0).cast("decimal(18,2)")

    def total(expr: Column, name: str, dtype: str = "bigint") -> Feature:
        return Feature(name, F.sum(expr), "sum", dtype)

    def top(expr: Column, name: str, dtype: str = "int") -> Feature:
        return Feature(name, F.max(expr), "other", dtype)

    household = F.lit(0).cast("decimal(18,2)")
    for c in K.HOUSEHOLD_AREAS:
        household = household + F.coalesce(_c(c), money0)
    house = F.coalesce(_c("dom_obyvana_m2"), money0) + F.coalesce(_c("dom_neobyvana_m2"), money0)
    other = F.lit(0).cast("decimal(18,2)")
    for c in K.OTHER_AREAS:
        other = other + F.coalesce(_c(c), money0)

    f: list[Feature] = [
        top(_nvl("active"), "i_active_ins"),
        total(_nvl("active"), "c_active_ins"),
        Feature("recency_start_ins", strict_least(F.min(F.coalesce(dfs, cap)), cap), "cap", "int"),
        Feature("day_end_ins", strict_least(F.max(F.when(dte > 0, dte).otherwise(cap)), cap), "cap", "int"),
        Feature("recency_end_ins", strict_least(F.max(F.when(dte < 0, -dte).otherwise(cap)), cap), "cap", "int"),
        Feature(
            "recency_canceled_ins",
            strict_least(F.min(F.coalesce(F.when(_c("days_from_canceled") >= 0, _c("days_from_canceled")), cap)), cap),
            "cap",
            "int",
        ),
        Feature(
            "recency_payout_ins",
            strict_least(F.min(F.coalesce(F.when(_c("days_from_payout") >= 0, _c("days_from_payout")), cap)), cap),
            "cap",
            "int",
        ),
        Feature("c_total_ins", F.col("cont_acct"), "distinct"),
        total(_nvl("i_canceled"), "c_canceled_total_ins"),
        top(_nvl("i_canceled"), "i_canceled_ins"),
        total(_nvl("household_property_ins_west"), "c_household_property_west_ins"),
        total(_nvl("household_property_ins_middle"), "c_household_property_central_ins"),
        total(_nvl("household_property_ins_east"), "c_household_property_east_ins"),
        total(_nvl("household_property_ins_capital"), "c_household_property_capital_ins"),
        total(household, "sum_area_household_ins", SUM_MONEY),
        top(household, "max_area_household_ins", "decimal(18,2)"),
        total(house, "sum_area_house_ins", SUM_MONEY),
        top(house, "max_area_house_ins", "decimal(18,2)"),
        total(other, "sum_area_ins", SUM_MONEY),
        top(other, "max_area_ins", "decimal(18,2)"),
        total(_nvl("hlasenie_pu"), "c_claim_ins_m"),
        total(_nvl("vznik_pu"), "c_event_ins_m"),
        total(_nvl("nelikvidna_pu"), "c_claim_denied_ins_m"),
        total(F.when((dte > 0) & active, _c("leasing")).otherwise(0), "c_leasing_ins"),
        top(_nvl("reminder"), "i_reminder_ins_m"),
        total(flag(F.coalesce(_c("plnenie_pu"), money0) > 0), "c_payout_ins_m"),
        total(F.coalesce(_c("plnenie_pu"), money0), "sum_payout_ins_m", SUM_MONEY),
        total(_nvl("i_vehicle_event_ins"), "c_vehicle_event_ins_m"),
        total(_nvl("i_household_property_event_ins"), "c_household_property_event_ins_m"),
        total(_nvl("i_life_event_ins"), "c_life_event_ins_m"),
        top(_nvl("num_insured"), "max_c_person_ins", "bigint"),
        top(_nvl("num_insured_senior"), "max_c_senior_ins", "bigint"),
        top(_nvl("num_insured_children"), "max_c_child_ins", "bigint"),
        top(_nvl("num_insured_small_children"), "max_c_small_child_ins", "bigint"),
        top(_nvl("num_insured_teen_children"), "max_c_teen_ins", "bigint"),
        Feature("avg_c_person_ins", F.avg(_nvl("num_insured")), "other", "double"),
    ]
    for t in range(4):
        f.append(total(F.when(active, _nvl(f"household_property_ins_type{t}")).otherwise(0), f"c_domos_type_{t}_ins"))

    def line_count(prefix: str, cond: Column) -> list[Feature]:
        out = []
        for line, col in LINE_FLAG.items():
            v = F.when(cond, _c(col)).otherwise(0)
            name = f"c_{prefix}{line}_ins"
            # Regular-expenses counts are presence flags (a maximum), as the feature set defines them.
            out.append(top(v, name, "bigint") if line == "reg_expenses" else total(v, name))
        return out

    f += line_count("", (dte > 0) & active)
    f += line_count("closed_", _c("active") == 0)
    f += line_count("opened_", opened)

    premium = F.coalesce(_c("payment_year"), money0)
    f += [
        total(F.when(active, premium).otherwise(money0), "sum_payment_year_ins", SUM_MONEY),
        total(F.when(active & (_c("i_nonlife_ins") == 0), premium).otherwise(money0), "sum_payment_year_life_ins", SUM_MONEY),
        total(F.when(active & (_c("i_nonlife_ins") == 1), premium).otherwise(money0), "sum_payment_year_nonlife_ins", SUM_MONEY),
        total(F.when(active, F.coalesce(_c("num_payment_year"), F.lit(0))).otherwise(0), "c_payment_year_ins", "decimal(38,0)"),
        Feature("c_prod_ins", F.col("prod_src_val"), "distinct"),
    ]
    for line, col in LINE_FLAG.items():
        f.append(total(F.when((_c(col) == 1) & active, premium).otherwise(money0), f"payment_{line}_ins", SUM_MONEY))
    for line in D_END_LINES:
        col = LINE_FLAG[line]
        v = F.when((_c(col) == 1) & active & (dte >= 0), dte).otherwise(cap)
        f.append(Feature(f"d_end_{line}_ins", strict_least(F.min(v), cap), "cap", "int"))
    for line in RECENCY_LINES:
        col = LINE_FLAG[line]
        v = F.when(_c(col) == 1, strict_least(dfs, cap)).otherwise(cap)
        f.append(Feature(f"recency_{line}_ins", F.min(v), "cap", "int"))

    def per_year(n: int, name: str) -> Feature:
        return total(flag(active & (_c("num_payment_year") == n)), name)

    travel = _c("travel_ins") == 1
    started = F.date_add(F.lit(dates.as_of), -dfs.cast("int"))
    in_month = travel & (started <= F.lit(dates.as_of)) & (
        F.date_add(started, _c("duration_travel_ins").cast("int")) > F.lit(dates.last_month)
    )
    trips = F.sum(_nvl("travel_ins")) + F.sum(_nvl("card_travel_ins"))
    luggage = F.when(trips == 0, F.lit(0.0)).otherwise(
        F.sum(F.coalesce(_c("travel_ins_luggage_amt"), money0)).cast("double")
        / (F.sum(_c("travel_ins")) + F.sum(_c("card_travel_ins"))).cast("double")
    )
    f += [
        top(_nvl("flg_pool"), "i_pool_ins"),
        top(_nvl("flg_liability"), "i_liability_ins"),
        total(F.when(active, F.coalesce(_c("capital_value"), money0)).otherwise(money0), "sum_capital_value_ins", SUM_MONEY),
        per_year(1, "c_yearly_payment_ins"),
        per_year(2, "c_biyearly_payment_ins"),
        per_year(4, "c_quarterly_payment_ins"),
        per_year(12, "c_monthly_payment_ins"),
        Feature("avg_luggage_travel_ins", luggage, "other", "double"),
        total(F.when(in_month, _c("duration_travel_ins")).otherwise(0), "sum_duration_travel_ins"),
        total(F.when(active, _nvl("travel_ins_europe")).otherwise(0), "c_europe_travel_ins"),
        total(_nvl("travel_ins_tourist"), "c_tourist_travel_ins"),
        top(_nvl("travel_ins_risksport"), "i_risksport_travel_ins"),
        Feature(
            "i_work_travel_ins",
            strict_greatest(
                F.max(F.when(active, _nvl("travel_ins_manual_labor")).otherwise(0)),
                F.max(F.when(active, _nvl("travel_ins_nonmanual_labor")).otherwise(0)),
            ),
            "other",
            "int",
        ),
        top(_nvl("travel_ins_family"), "i_family_travel_ins"),
        top(_nvl("travel_ins_exclusive"), "i_exclusive_travel_ins"),
        total(F.when(active, F.coalesce(_c("sum_owed"), money0)).otherwise(money0), "sum_owed_ins_m", SUM_MONEY),
        top(flag(active & (F.coalesce(_c("sum_owed"), money0) > 0)), "i_owed_ins_m"),
    ]
    return f


# The 113 current-month aggregates in output order (``month_features`` builds them in this order).
MONTH_COLUMNS: tuple[str, ...] = (
    "i_active_ins", "c_active_ins", "recency_start_ins", "day_end_ins", "recency_end_ins",
    "recency_canceled_ins", "recency_payout_ins", "c_total_ins", "c_canceled_total_ins", "i_canceled_ins",
    "c_household_property_west_ins", "c_household_property_central_ins", "c_household_property_east_ins",
    "c_household_property_capital_ins", "sum_area_household_ins", "max_area_household_ins",
    "sum_area_house_ins", "max_area_house_ins", "sum_area_ins", "max_area_ins", "c_claim_ins_m",
    "c_event_ins_m", "c_claim_denied_ins_m", "c_leasing_ins", "i_reminder_ins_m", "c_payout_ins_m",
    "sum_payout_ins_m", "c_vehicle_event_ins_m", "c_household_property_event_ins_m", "c_life_event_ins_m",
    "max_c_person_ins", "max_c_senior_ins", "max_c_child_ins", "max_c_small_child_ins", "max_c_teen_ins",
    "avg_c_person_ins", "c_domos_type_0_ins", "c_domos_type_1_ins", "c_domos_type_2_ins", "c_domos_type_3_ins",
    "c_travel_ins", "c_mtpl_ins", "c_casco_ins", "c_household_property_ins", "c_reg_expenses_ins",
    "c_card_travel_ins", "c_accident_vehicle_ins", "c_business_risk_ins", "c_risk_life_ins",
    "c_invest_life_ins", "c_closed_travel_ins", "c_closed_mtpl_ins", "c_closed_casco_ins",
    "c_closed_household_property_ins", "c_closed_reg_expenses_ins", "c_closed_card_travel_ins",
    "c_closed_accident_vehicle_ins", "c_closed_business_risk_ins", "c_closed_risk_life_ins",
    "c_closed_invest_life_ins", "c_opened_travel_ins", "c_opened_mtpl_ins", "c_opened_casco_ins",
    "c_opened_household_property_ins", "c_opened_reg_expenses_ins", "c_opened_card_travel_ins",
    "c_opened_accident_vehicle_ins", "c_opened_business_risk_ins", "c_opened_risk_life_ins",
    "c_opened_invest_life_ins", "sum_payment_year_ins", "sum_payment_year_life_ins",
    "sum_payment_year_nonlife_ins", "c_payment_year_ins", "c_prod_ins", "payment_travel_ins",
    "payment_mtpl_ins", "payment_casco_ins", "payment_household_property_ins", "payment_reg_expenses_ins",
    "payment_card_travel_ins", "payment_accident_vehicle_ins", "payment_business_risk_ins",
    "payment_risk_life_ins", "payment_invest_life_ins", "d_end_travel_ins", "d_end_mtpl_ins",
    "d_end_casco_ins", "d_end_reg_expenses_ins", "d_end_card_travel_ins", "d_end_business_risk_ins",
    "d_end_risk_life_ins", "d_end_invest_life_ins", "recency_travel_ins", "recency_mtpl_ins",
    "recency_household_property_ins", "i_pool_ins", "i_liability_ins", "sum_capital_value_ins",
    "c_yearly_payment_ins", "c_biyearly_payment_ins", "c_quarterly_payment_ins", "c_monthly_payment_ins",
    "avg_luggage_travel_ins", "sum_duration_travel_ins", "c_europe_travel_ins", "c_tourist_travel_ins",
    "i_risksport_travel_ins", "i_work_travel_ins", "i_family_travel_ins", "i_exclusive_travel_ins",
    "sum_owed_ins_m", "i_owed_ins_m",
)


def customer_month(client_base: DataFrame, facts: DataFrame, dates: RunDates) -> DataFrame:
    """Per spine customer of the as-of month: the 113 current-month aggregates.

    The facts are aggregated per customer first (partial aggregation runs
    map-side, so a customer holding a large share of the rows is combined
    before the shuffle), then joined to the spine, which is one row per
    customer with its number of stored spine rows.  A customer stored k times
    in the spine counts each additive feature k times, as joining the stored
    rows would.  Customers without facts get 0, or CAP for recency features.
    """
    specs = month_features(dates)
    plain = [x for x in specs if x.kind != "distinct"]
    per_customer = facts.groupBy("customerid").agg(*[x.expr.alias(x.name) for x in plain])
    for x in specs:
        if x.kind == "distinct":
            per_customer = per_customer.join(distinct_count(facts, x.expr, x.name), "customerid", "left")
    spine = (
        roles.customer_spine(client_base, dates)
        .groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("__copies"), F.min("month_id").alias("month_id"))
    )
    defaults = {s.name: (F.lit(dates.cap) if s.kind == "cap" else F.lit(0)) for s in specs}
    joined = on_spine(spine, "customerid", per_customer, defaults)
    cols = [F.col("month_id").cast("int").alias("month_id"), F.col("customerid")]
    for s in specs:
        v = F.col(s.name)
        if s.kind == "sum":
            v = v * F.col("__copies")
        cols.append(v.cast(s.dtype).alias(s.name))
    return joined.select(*cols)


def distinct_count(facts: DataFrame, value: Column, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` per customer, as two grouped aggregates.

    Reducing to distinct (customer, value) pairs first is a partial
    aggregate on the pair, so a customer with very many rows is combined
    map-side; keeping it out of the wide aggregate avoids the row-multiplying
    ``Expand`` that several distinct counts in one aggregate need.
    """
    pairs = facts.select("customerid", value.alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return pairs.groupBy("customerid").agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------- history reads


def history_months(history: DataFrame, lo: int, hi: int) -> DataFrame:
    """Stored feature rows with ``lo <= month_id <= hi`` (literal keys, so partitions are pruned)."""
    return history.where((F.col("month_id") >= F.lit(lo)) & (F.col("month_id") <= F.lit(hi)))


def prev_month(history: DataFrame, dates: RunDates) -> DataFrame:
    """Active policy count per customer one month before the as-of month."""
    k = dates.month_key(-1)
    return history_months(history, k, k).select("customerid", "c_active_ins")


def prev_quarter(history: DataFrame, dates: RunDates) -> DataFrame:
    """Active yearly premium per customer three months before the as-of month."""
    k = dates.month_key(-3)
    return history_months(history, k, k).select("customerid", "sum_payment_year_ins")


def _any(expr: Column) -> Column:
    return F.when(expr > 0, F.lit(1)).otherwise(F.lit(0))


def _past_features(
    window: str, total: Callable[[str], Column], largest: Callable[[str], Column], opened_expenses: str
) -> list[Column]:
    """The aggregates of stored months that the monthly job reads, named ``<window>_...``.

    ``total`` and ``largest`` aggregate one stored feature over the window.
    ``opened_expenses`` names the feature that counts as opened regular-expenses
    policies.
    """
    life_opened = total("c_opened_risk_life_ins") + total("c_opened_invest_life_ins") + total(opened_expenses)
    life_held = total("c_risk_life_ins") + total("c_invest_life_ins") + total("c_reg_expenses_ins")
    features = {
        "sum_payout_ins": total("sum_payout_ins_m"),
        "c_claim_ins": total("c_claim_ins_m"),
        "c_claim_denied_ins": total("c_claim_denied_ins_m"),
        "i_work_travel_ins": largest("i_work_travel_ins"),
        "i_owed_ins": largest("i_owed_ins_m"),
        "i_reminder_ins": largest("i_reminder_ins_m"),
        "i_opened_life_ins": _any(life_opened),
        "i_opened_nonlife_ins": _any(total("c_opened_ins") - life_opened),
        "i_life_ins": _any(life_held),
        "i_nonlife_ins": _any(total("c_active_ins") - life_held),
    }
    return [column.alias(f"{window}_{name}") for name, column in features.items()]


def _quarter_features(value: Callable[[str], Column]) -> list[Column]:
    """The ten quarterly aggregates over the stored features that ``value`` reads."""
    return _past_features("q", lambda c: F.sum(value(c)), lambda c: F.max(value(c)), "c_opened_reg_expenses_ins")


def year_features(total: Callable[[str], Column] = F.sum, largest: Callable[[str], Column] = F.max) -> list[Column]:
    """The eleven yearly aggregates.

    As the feature set defines them, the yearly "opened" flags count held
    (not opened) regular-expenses policies.
    """
    days = total("sum_duration_travel_ins").alias("y_sum_duration_travel_ins")
    return [*_past_features("y", total, largest, "c_reg_expenses_ins"), days]


def history_quarter(history: DataFrame, dates: RunDates) -> DataFrame:
    """Ten sums and maxima per customer over the two months before the as-of month."""
    h = history_months(history, dates.month_key(-2), dates.month_key(-1))
    return h.groupBy("customerid").agg(*_quarter_features(F.col))


def history_year(history: DataFrame, dates: RunDates) -> DataFrame:
    """Eleven sums and maxima per customer over the eleven months before the as-of month."""
    h = history_months(history, dates.month_key(-11), dates.month_key(-1))
    return h.groupBy("customerid").agg(*year_features())


def history_reads(history: DataFrame, dates: RunDates) -> DataFrame:
    """All that the monthly job reads from stored months, per customer and in one scan.

    The columns are those of ``prev_month``, ``prev_quarter``,
    ``history_quarter`` and ``history_year``; a month that a customer lacks
    counts as 0 or gives NULL.
    """

    def within(first: int, last: int) -> Callable[[str], Column]:
        months = F.col("month_id").between(dates.month_key(first), dates.month_key(last))
        return lambda name: F.when(months, F.col(name))

    return history_months(history, dates.month_key(-11), dates.month_key(-1)).groupBy("customerid").agg(
        F.max(within(-1, -1)("c_active_ins")).alias("prev_c_active_ins"),
        F.max(within(-3, -3)("sum_payment_year_ins")).alias("prev_q_sum_payment_year_ins"),
        *_quarter_features(within(-2, -1)),
        *year_features(),
    )


# ---------------------------------------------------------------- assembly

HISTORY_COLUMNS: tuple[str, ...] = (
    "i_opened_ins", "c_opened_ins", "sum_payout_ins_q", "sum_payout_ins_y", "c_claim_ins_q", "c_claim_ins_y",
    "i_claim_denied_ins_q", "i_claim_denied_ins_y", "i_work_travel_ins_q", "i_work_travel_ins_y",
    "rel_change_payment_year_ins_q", "i_opened_life_ins_q", "i_opened_nonlife_ins_q", "i_opened_life_ins_y",
    "i_opened_nonlife_ins_y", "i_life_ins_q", "i_nonlife_ins_q", "i_life_ins_y", "i_nonlife_ins_y",
    "i_reminder_ins_q", "i_reminder_ins_y", "i_owed_ins_q", "i_owed_ins_y", "sum_duration_travel_ins_y",
    "i_key_employee_ins", "i_life_assured_ins",
)
FEATURE_COLUMNS: tuple[str, ...] = ("month_id", "customerid") + MONTH_COLUMNS + HISTORY_COLUMNS


def empty_history(spark: SparkSession) -> DataFrame:
    """A typed feature table with no rows: the history before the first stored month."""
    return spark.createDataFrame([], feature_ddl())


_TYPES: dict[str, str] = {}


def feature_types() -> dict[str, str]:
    """Declared type of every feature column (computed once per process, kept as type names)."""
    if not _TYPES:
        types = {"month_id": "int", "customerid": "bigint"}
        for x in month_features(RunDates()):
            types[x.name] = x.dtype
        for c in HISTORY_COLUMNS:
            types[c] = "int"
        for c in ("c_opened_ins", "c_claim_ins_q", "c_claim_ins_y", "sum_duration_travel_ins_y",
                  "i_claim_denied_ins_q", "i_claim_denied_ins_y"):
            types[c] = "bigint"
        types["sum_payout_ins_q"] = types["sum_payout_ins_y"] = "decimal(38,2)"
        types["rel_change_payment_year_ins_q"] = "double"
        _TYPES.update(types)
    return dict(_TYPES)


def feature_ddl() -> str:
    """The feature table's schema as a DDL string, in column order."""
    types = feature_types()
    return ", ".join(f"`{c}` {types[c]}" for c in FEATURE_COLUMNS)


def assemble(month: DataFrame, history: DataFrame, role_flags: DataFrame, dates: RunDates) -> DataFrame:
    """The 141 named, ordered feature columns.

    Every joined frame is one row per customer (history aggregates are
    grouped first; ``role_flags`` has one row per flagged customer with
    ``i_key_employee_ins`` and ``i_life_assured_ins``), so the left joins keep
    one row per spine customer.  A missing history month counts as 0.
    """
    j = month.join(role_flags, "customerid", "left").join(history_reads(history, dates), "customerid", "left")
    c = F.col

    def z(name: str) -> Column:
        return F.coalesce(c(name), F.lit(0))

    active_now, active_prev = z("c_active_ins"), z("prev_c_active_ins")
    life_opened = c("c_opened_risk_life_ins") + c("c_opened_invest_life_ins") + c("c_opened_reg_expenses_ins")
    nonlife_opened = sum((c(f"c_opened_{p}_ins") for p in NONLIFE_OPEN_LINES[1:]), c(f"c_opened_{NONLIFE_OPEN_LINES[0]}_ins"))
    life_held = c("c_risk_life_ins") + c("c_invest_life_ins") + c("c_reg_expenses_ins")
    prev_prem = c("prev_q_sum_payment_year_ins")
    hist = {
        "i_opened_ins": flag(active_now > active_prev),
        "c_opened_ins": F.when(active_now > active_prev, active_now - active_prev).otherwise(F.lit(0)),
        "sum_payout_ins_q": c("sum_payout_ins_m") + z("q_sum_payout_ins"),
        "sum_payout_ins_y": c("sum_payout_ins_m") + z("y_sum_payout_ins"),
        "c_claim_ins_q": c("c_claim_ins_m") + z("q_c_claim_ins"),
        "c_claim_ins_y": c("c_claim_ins_m") + z("y_c_claim_ins"),
        "i_claim_denied_ins_q": strict_greatest(strict_least(c("c_claim_denied_ins_m"), F.lit(1)), z("q_c_claim_denied_ins")),
        "i_claim_denied_ins_y": strict_greatest(strict_least(c("c_claim_denied_ins_m"), F.lit(1)), z("y_c_claim_denied_ins")),
        "i_work_travel_ins_q": strict_greatest(c("i_work_travel_ins"), z("q_i_work_travel_ins")),
        "i_work_travel_ins_y": strict_greatest(c("i_work_travel_ins"), z("y_i_work_travel_ins")),
        "rel_change_payment_year_ins_q": F.when(
            prev_prem != 0,
            (c("sum_payment_year_ins") - prev_prem).cast("double") / prev_prem.cast("double"),
        ).otherwise(F.lit(0.0)),
        "i_opened_life_ins_q": strict_greatest(_any(life_opened), z("q_i_opened_life_ins")),
        "i_opened_nonlife_ins_q": strict_greatest(_any(nonlife_opened), z("q_i_opened_nonlife_ins")),
        "i_opened_life_ins_y": strict_greatest(_any(life_opened), z("y_i_opened_life_ins")),
        "i_opened_nonlife_ins_y": strict_greatest(_any(nonlife_opened), z("y_i_opened_nonlife_ins")),
        "i_life_ins_q": strict_greatest(_any(life_held), z("q_i_life_ins")),
        "i_nonlife_ins_q": strict_greatest(_any(c("c_active_ins") - life_held), z("q_i_nonlife_ins")),
        "i_life_ins_y": strict_greatest(_any(life_held), z("y_i_life_ins")),
        "i_nonlife_ins_y": strict_greatest(_any(c("c_active_ins") - life_held), z("y_i_nonlife_ins")),
        "i_reminder_ins_q": strict_greatest(c("i_reminder_ins_m"), z("q_i_reminder_ins")),
        "i_reminder_ins_y": strict_greatest(c("i_reminder_ins_m"), z("y_i_reminder_ins")),
        "i_owed_ins_q": strict_greatest(c("i_owed_ins_m"), z("q_i_owed_ins")),
        "i_owed_ins_y": strict_greatest(c("i_owed_ins_m"), z("y_i_owed_ins")),
        "sum_duration_travel_ins_y": c("sum_duration_travel_ins") + z("y_sum_duration_travel_ins"),
        "i_key_employee_ins": z("i_key_employee_ins"),
        "i_life_assured_ins": z("i_life_assured_ins"),
    }
    schema = feature_types()
    out = [c(x) for x in ("month_id", "customerid") + MONTH_COLUMNS]
    out += [hist[x].cast(schema[x]).alias(x) for x in HISTORY_COLUMNS]
    return j.select(*out)


# ---------------------------------------------------------------- the job


def monthly_facts(src: Sources, dates: RunDates, feeds_: Dt.DetailFeeds = Dt.DetailFeeds(),
                  cards: DataFrame | None = None, services: DataFrame | None = None,
                  staged: DataFrame | None = None) -> DataFrame:
    """Union of the policy fact and, when cards are given, the card cover fact."""
    staged = staging.staged_contracts(src, dates) if staged is None else staged
    canc = feeds.contract_cancellations(staged, src.cancel_feed, dates)
    policy = Fa.policy_facts(canc, src.prod_category, src.claim_feed, dates, feeds_)
    card = None
    if cards is not None and services is not None:
        card = Fa.card_cover_facts(cards, services, src.prod_category, staged, dates)
    return Fa.all_facts(policy, card)


def insurance_features(
    src: Sources,
    dates: RunDates,
    history: DataFrame | None = None,
    feeds_: Dt.DetailFeeds = Dt.DetailFeeds(),
    cards: DataFrame | None = None,
    services: DataFrame | None = None,
) -> DataFrame:
    """The whole monthly job: one row per spine customer at D with the 141 features.

    The staged contract table is materialised once (it feeds the facts, the
    card price list and both role flags), with policy numbers protected in
    storage and restored only inside the plans that read it.
    """
    spark = src.spark
    history = empty_history(spark) if history is None else history
    staged = staged_once(src, dates)
    facts = stored_facts(monthly_facts(src, dates, feeds_, cards, services, staged))
    month = customer_month(src.client_base, facts, dates)
    return assemble(month, history, roles.role_flags(src, staged, dates), dates)


def stored_facts(facts: DataFrame) -> DataFrame:
    """The fact rows stored once for their three consumers, policy numbers as tokens.

    The roll-up only counts distinct policy numbers, which tokens preserve,
    so the clear numbers are never written.
    """
    from vantage.functions.protect import protect_column, run_key

    return materialize(protect_column(facts, "cont_acct", run_key()))


def staged_once(src: Sources, dates: RunDates) -> DataFrame:
    """The staged contracts, stored once with protected policy numbers and read back in clear."""
    from vantage.functions.protect import protect_column, run_key, unprotect_column

    key = run_key()
    stored = materialize(protect_column(staging.staged_contracts(src, dates), "cont_acct", key))
    return unprotect_column(stored, "cont_acct", key).select(*staging.STAGED_COLUMNS)


def month_dates(dates: RunDates, offset: int) -> RunDates:
    """Run dates shifted by ``offset`` months, horizon shifted alike (month ends kept)."""
    return RunDates(as_of=shift_months(dates.as_of, offset), horizon=shift_months(dates.horizon, offset))


def run_month(src: Sources, dates: RunDates, path: str, **kw) -> DataFrame:
    """Compute month ``ym(D)`` from the months already stored at ``path`` and store it.

    The month is written with dynamic partition overwrite, so a rerun or a
    resumed run replaces exactly that partition and never doubles rows.
    """
    spark = src.spark
    history = read_history(spark, path)
    out = insurance_features(src, dates, history, **kw)
    write_partitions(out, path, "month_id")
    return read_history(spark, path).where(F.col("month_id") == F.lit(dates.month_id))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table at ``path`` (empty and typed when nothing is stored yet)."""
    from vantage.sources.sinks import has_table

    if not has_table(spark, path):
        return empty_history(spark)
    stored = spark.read.schema(feature_ddl()).parquet(path)
    return stored.select(*FEATURE_COLUMNS)


def backfill(src: Sources, months: list[RunDates], path: str, **kw) -> list[int]:
    """Run the job for each month that is not finished yet, oldest first; each reads the months stored before it.

    Returns the months that it ran.  A stopped backfill goes on with the month
    it was in.  Rereading from storage keeps every plan small: no month's plan
    contains the lineage of the months before it.
    """
    return run_unfinished(src.spark, months, path, lambda dates: run_month(src, dates, path, **kw))


def default_store(spark: SparkSession, name: str = "insurance-features") -> str:
    """A new, unique table location under the shared checkpoint folder."""
    return scratch_path(spark, name)

"""The 79-column contract fact: one branch for insurer policies, one for card travel cover.

Both branches produce ``FACT_COLUMNS`` in the same order and types, so they
union by name.  The policy fact is not one row per policy: claims, reminders
and detail rows are joined on the policy number without de-duplication and
the result is made distinct over all 79 columns, so two claims that differ in
a fact column give two rows.  Each joined feed is first reduced to the
distinct tuples of the columns the fact derives from it; under the final
``distinct`` that gives the same rows while the joins carry far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import flag, strict_least
from vantage.operators.aggregates import nth_values
from vantage.operators.joins import flag_match, left_join_hot_keys
from vantage.operators.temporal import in_window
from vantage.plans.insurance import codes as K
from vantage.plans.insurance import details as Dt
from vantage.plans.insurance.feeds import claim_indicators, recent_claims
from vantage.plans.insurance.holdings import before_as_of, travel_duration
from vantage.plans.insurance.staging import stored_once

MONEY = "decimal(18,2)"

FACT_COLUMNS: tuple[str, ...] = (
    "monthid", "customerid", "cont_acct", "active", "prod_src_val", "i_nonlife_ins",
    "days_from_agreement", "days_from_start", "days_to_end", "days_from_canceled", "days_from_payout",
    "i_canceled", "payment_year", "num_payment_year", "capital_value",
    "risk_life_ins", "invest_life_ins", "loan_ins", "reg_expenses_ins", "card_travel_ins", "travel_ins",
    "mtpl_ins", "casco_ins", "drivers_accident_ins", "household_property_ins", "business_risk_ins",
    "travel_ins_europe", "travel_ins_tourist", "travel_ins_risksport", "travel_ins_manual_labor",
    "travel_ins_nonmanual_labor", "travel_ins_luggage_amt", "duration_travel_ins", "travel_ins_family",
    "travel_ins_exclusive", "num_insured", "num_insured_children", "num_insured_small_children",
    "num_insured_teen_children", "num_insured_senior",
    "household_property_ins_type0", "household_property_ins_type1", "household_property_ins_type2",
    "household_property_ins_type3", "flg_liability", "flg_pool",
    "household_property_ins_west", "household_property_ins_middle", "household_property_ins_east",
    "household_property_ins_capital",
    "pivnica_plocha", "garaz_plocha", "domacnost_podkrovie_m2", "domacnost_byt_m2", "povala_plocha",
    "vedl_budova_plocha", "domacnost_garaz_m2", "prizemie_plocha", "domacnost_vedl_budova_m2",
    "domacnost_prizemie_m2", "domacnost_pivnica_m2", "podkrovie_plocha", "podlazie_plocha",
    "domacnost_povala_m2", "byt_plocha", "domacnost_podlazie_m2", "dom_obyvana_m2", "dom_neobyvana_m2",
    "hlasenie_pu", "vznik_pu", "revidacia_pu", "plnenie_pu", "nelikvidna_pu",
    "i_vehicle_event_ins", "i_household_property_event_ins", "i_life_event_ins",
    "leasing", "reminder", "sum_owed",
)

# Declared type of each fact column; everything not listed is an int 0/1 flag.
_TYPES = {
    "monthid": "int", "customerid": "bigint", "cont_acct": "string", "prod_src_val": "string",
    "days_from_agreement": "int", "days_from_start": "int", "days_to_end": "int",
    "days_from_canceled": "int", "days_from_payout": "int",
    "payment_year": MONEY, "num_payment_year": "decimal(28,0)", "capital_value": MONEY,
    "travel_ins_luggage_amt": MONEY, "duration_travel_ins": "int",
    "num_insured": "bigint", "num_insured_children": "bigint", "num_insured_small_children": "bigint",
    "num_insured_teen_children": "bigint", "num_insured_senior": "bigint",
    "plnenie_pu": MONEY, "sum_owed": MONEY,
    **{c: MONEY for c in K.AREA_LABELS.values()},
}

TRAVEL_FLAGS = (
    "travel_ins_europe", "travel_ins_tourist", "travel_ins_risksport", "travel_ins_manual_labor",
    "travel_ins_nonmanual_labor", "travel_ins_luggage_amt", "travel_ins_family", "travel_ins_exclusive",
)
PERSON_COUNTS = (
    "num_insured", "num_insured_children", "num_insured_small_children", "num_insured_teen_children",
    "num_insured_senior",
)
HOME_FLAGS = (
    "household_property_ins_type0", "household_property_ins_type1", "household_property_ins_type2",
    "household_property_ins_type3", "flg_liability", "flg_pool", "household_property_ins_west",
    "household_property_ins_middle", "household_property_ins_east", "household_property_ins_capital",
)
CLAIM_FLAGS = (
    "hlasenie_pu", "vznik_pu", "revidacia_pu", "plnenie_pu", "nelikvidna_pu",
    "i_vehicle_event_ins", "i_household_property_event_ins", "i_life_event_ins", "days_from_payout",
)


def fact_type(name: str) -> str:
    return _TYPES.get(name, "int")


def conform(df: DataFrame) -> DataFrame:
    """The fact columns in order, each cast to its declared type."""
    return df.select(*[F.col(c).cast(fact_type(c)).alias(c) for c in FACT_COLUMNS])


def _zero(name: str) -> Column:
    return F.lit(0).cast(fact_type(name))


# ---------------------------------------------------------------- per-policy-number sides


def claim_side(claim_feed: DataFrame, dates: RunDates) -> DataFrame:
    """Distinct claim-derived fact tuples per policy number from last month's claims."""
    recent = recent_claims(claim_feed, dates)
    ind = claim_indicators(dates)
    d = F.lit(dates.as_of)
    paid_by_now = (F.col("plnenie") > 0) & (F.col("reviewed_dt") <= d)
    payout_days = F.when(
        paid_by_now, F.datediff(d, F.coalesce(F.col("reviewed_dt"), F.lit(dates.horizon)))
    ).otherwise(F.lit(dates.cap))
    return recent.select(
        F.col("cpz"),
        ind["reported"].alias("hlasenie_pu"),
        ind["occurred"].alias("vznik_pu"),
        ind["reviewed"].alias("revidacia_pu"),
        ind["payout"].alias("plnenie_pu"),
        ind["denied"].alias("nelikvidna_pu"),
        ind["vehicle_event"].alias("i_vehicle_event_ins"),
        ind["home_event"].alias("i_household_property_event_ins"),
        ind["life_event"].alias("i_life_event_ins"),
        payout_days.alias("days_from_payout"),
    ).distinct()


def product_side(prod_category: DataFrame) -> DataFrame:
    """Distinct product-line flag tuples per insurer product code (fixed-size catalogue)."""
    l3, l4 = F.col("lvl3_category"), F.col("lvl4_category")
    cat = prod_category.where(F.col("src_syst_cd") == K.SRC_INSURER).select(
        "prod_src_val",
        flag(l3 == 3110).alias("risk_life_ins"),
        flag(l3 == 3130).alias("invest_life_ins"),
        flag(l3 == K.LOAN_LVL3).alias("loan_ins"),
        flag(l3 == 3120).alias("reg_expenses_ins"),
        flag(l4 == K.CARD_TRAVEL_LVL4).alias("card_travel_ins"),
        flag((l3 == K.TRAVEL_LVL3) & l4.isNull()).alias("travel_ins"),
        flag(l3 == 3220).alias("mtpl_ins"),
        flag(l3 == 3230).alias("casco_ins"),
        flag(l3 == 3240).alias("drivers_accident_ins"),
        flag(l3 == 3250).alias("household_property_ins"),
        flag(l3 == 3270).alias("business_risk_ins"),
    )
    return cat.distinct()


PRODUCT_FLAGS = (
    "risk_life_ins", "invest_life_ins", "loan_ins", "reg_expenses_ins", "card_travel_ins", "travel_ins",
    "mtpl_ins", "casco_ins", "drivers_accident_ins", "household_property_ins", "business_risk_ins",
)


def _join_side(rows: DataFrame, side: DataFrame | None, columns: tuple[str, ...], hot: bool = False) -> DataFrame:
    """Left-join a per-policy-number side on ``cont_acct``; without a side, add zero columns."""
    if side is None:
        return rows.select(*rows.columns, *[_zero(c).alias(c) for c in columns])
    s = side.withColumnRenamed("cpz", "__cpz")
    if hot:
        j = left_join_hot_keys(rows, s, rows["cont_acct"], "__cpz")
    else:
        j = rows.join(s, rows["cont_acct"] == s["__cpz"], "left")
    return j.drop("__cpz")


def policy_facts(
    cancellations: DataFrame,
    prod_category: DataFrame,
    claim_feed: DataFrame,
    dates: RunDates,
    feeds: Dt.DetailFeeds = Dt.DetailFeeds(),
) -> DataFrame:
    """The 79-column fact for contracts signed and started before D.

    ``cancellations`` is the output of ``feeds.contract_cancellations``.  The
    claim side is joined with ``left_join_hot_keys``, because one fleet policy
    can hold a large share of all claim rows.
    """
    d = F.lit(dates.as_of)
    cap = dates.cap
    rows = before_as_of(cancellations, dates)
    rows = rows.join(product_side(prod_category), "prod_src_val", "left")
    cat = prod_category.select("prod_src_val", "src_syst_dsc", "lvl2_category", "prod_dsc")
    rows = flag_match(
        rows, cat, "prod_src_val", "prod_src_val", "i_nonlife_ins",
        (F.col("src_syst_dsc") == K.NONLIFE_SOURCE) & (F.col("lvl2_category") == K.LVL2_NONLIFE),
    )
    rows = flag_match(rows, cat, "prod_src_val", "prod_src_val", "leasing", F.lower(F.col("prod_dsc")).contains("leasing"))

    travel = Dt.travel_flags(feeds.travel) if feeds.travel is not None else None
    persons = Dt.insured_person_counts(feeds.travellers, dates) if feeds.travellers is not None else None
    homes = Dt.home_flags(feeds.homes, feeds.postcodes, feeds.regions) if feeds.homes is not None else None
    areas = Dt.home_areas(feeds.areas) if feeds.areas is not None else None
    reminders = Dt.reminder_flags(feeds.reminders, dates) if feeds.reminders is not None else None
    rows = _join_side(rows, travel, TRAVEL_FLAGS)
    rows = _join_side(rows, persons, PERSON_COUNTS)
    rows = _join_side(rows, homes, HOME_FLAGS)
    rows = _join_side(rows, areas, tuple(K.AREA_LABELS.values()))
    rows = _join_side(rows, reminders, ("reminder", "sum_owed"))
    # The claim join reads its left side twice.
    rows = _join_side(stored_once(rows), claim_side(claim_feed, dates), CLAIM_FLAGS, hot=True)

    def nvl(c: str) -> Column:
        return F.coalesce(F.col(c), _zero(c))

    canceled = F.col("canceled_dt")
    travel_line = F.col("travel_ins") == 1
    out = rows.select(
        F.lit(dates.month_id).alias("monthid"),
        "customerid",
        "cont_acct",
        "active",
        "prod_src_val",
        "i_nonlife_ins",
        F.datediff(d, F.col("sign_dt")).alias("days_from_agreement"),
        F.datediff(d, F.col("start_dt")).alias("days_from_start"),
        strict_least(F.datediff(F.col("end_dt"), d), F.lit(cap)).alias("days_to_end"),
        F.datediff(d, F.coalesce(canceled, F.lit(dates.horizon))).alias("days_from_canceled"),
        F.coalesce(F.col("days_from_payout"), F.lit(cap)).alias("days_from_payout"),
        flag((canceled < F.col("end_dt")) & in_window(canceled, dates.last_month, dates.as_of)).alias("i_canceled"),
        F.col("premium").alias("payment_year"),
        F.round(F.try_divide(F.col("premium"), F.col("payment_value"))).alias("num_payment_year"),
        F.coalesce(F.col("capital_value"), _zero("capital_value")).alias("capital_value"),
        *[nvl(c).alias(c) for c in PRODUCT_FLAGS],
        *[nvl(c).alias(c) for c in TRAVEL_FLAGS[:6]],
        F.when(travel_line, travel_duration(dates)).otherwise(F.lit(0)).alias("duration_travel_ins"),
        *[nvl(c).alias(c) for c in TRAVEL_FLAGS[6:]],
        *[nvl(c).alias(c) for c in PERSON_COUNTS],
        *[nvl(c).alias(c) for c in HOME_FLAGS],
        *[nvl(c).alias(c) for c in K.AREA_LABELS.values()],
        *[nvl(c).alias(c) for c in CLAIM_FLAGS[:-1]],
        "leasing",
        nvl("reminder").alias("reminder"),
        nvl("sum_owed").alias("sum_owed"),
    )
    return conform(out).distinct()


# ---------------------------------------------------------------- card branch


def tariff_prices(staged: DataFrame, dates: RunDates) -> DataFrame:
    """One row: the four card-travel tariff prices from last month's card-travel instalments."""
    recent = staged.where(
        (F.col("prod_src_val") == K.CARD_TRAVEL_PRODUCT)
        & F.col("start_dt").between(F.lit(dates.last_month), F.lit(dates.as_of))
    )
    picks = {name: (n, distinct) for name, n, distinct in K.CARD_TARIFFS.values()}
    return nth_values(recent, "payment_value", picks)


def card_cover_facts(
    cards: DataFrame, services: DataFrame, prod_category: DataFrame, staged: DataFrame, dates: RunDates
) -> DataFrame:
    """The 79 fact columns for travel cover on this month's payment cards.

    ``cards``: month_id, card_id, account_owner, prod_id_card; ``services``:
    the output of ``details.card_services``.  Every card cover shares the
    policy number ``'-1'`` and product ``'301'``; its premium is the price of
    its tariff (``tariff_prices``, a one-row table broadcast to every task),
    and the Standard tariff is free on the level-4 1122 card products.
    """
    d = F.lit(dates.as_of)
    month_cards = cards.where(F.col("month_id") == dates.month_id).select("card_id", "account_owner", "prod_id_card")
    valid = services.where((F.col("start_dt") <= d) & (F.col("end_dt") > d))
    free = Dt.free_standard_products(prod_category).withColumn("__free", F.lit(1))
    j = (
        month_cards.join(valid, "card_id")
        .join(free, F.col("prod_id_card") == free["prod_id"], "left")
        .drop(free["prod_id"])
        .crossJoin(F.broadcast(tariff_prices(staged, dates)))
    )
    name = F.col("prod_nm_cz")
    by_name = {tariff: F.col(col) for tariff, (col, _, _) in K.CARD_TARIFFS.items()}
    premium = F.when((name == "Standard") & F.col("__free").isNotNull(), F.lit(0).cast(MONEY))
    for tariff, price in by_name.items():
        premium = premium.when(name == tariff, price)
    values = {
        "monthid": F.lit(dates.month_id),
        "customerid": F.col("account_owner"),
        "cont_acct": F.lit("-1"),
        "active": F.lit(1),
        "prod_src_val": F.lit(K.CARD_TRAVEL_PRODUCT),
        "i_nonlife_ins": F.lit(1),
        "days_from_agreement": F.datediff(d, F.col("start_dt")),
        "days_from_start": F.datediff(d, F.col("start_dt")),
        "days_to_end": F.datediff(F.col("end_dt"), d),
        "days_from_canceled": F.lit(dates.cap),
        "days_from_payout": F.lit(dates.cap),
        "payment_year": premium,
        "card_travel_ins": F.lit(1),
        "travel_ins_family": flag(name.isin(*K.CARD_FAMILY_TARIFFS)),
        "travel_ins_exclusive": flag(name.isin(*K.CARD_EXCLUSIVE_TARIFFS)),
    }
    out = j.select(*[values.get(c, _zero(c)).alias(c) for c in FACT_COLUMNS])
    return conform(out)


def all_facts(policy: DataFrame, cards: DataFrame | None) -> DataFrame:
    """Union of the policy and card branches (positional columns conformed by name)."""
    return policy if cards is None else conform(policy).unionByName(conform(cards))

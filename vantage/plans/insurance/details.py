"""Policy-detail feeds: travel, travellers, homes, areas, regions, reminders, cards and life persons.

The warehouse delivers these as separate tables keyed by policy number
(``cpz``).  A deployment that lacks one passes ``None``; the policy fact then
uses the column defaults (0), exactly as a left join that finds nothing.
Every function here reduces its feed to the columns the fact reads, so the
later joins carry few, narrow rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import birth_number_age, flag, parse_ymd
from vantage.operators.aggregates import envelope, widen
from vantage.operators.joins import flag_match
from vantage.operators.temporal import as_of, in_window
from vantage.plans.insurance import codes as K

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class DetailFeeds:
    """Optional detail tables (``None`` when a deployment does not have them).

    travel: cpz, ins_territory, risk_type, luggage_ins_amt, variant
    travellers: cpz, osobavztah, kod_rc
    homes: cpz, house_ins_type, region_ins_reality, flg_liability, package_type, flg_pool
    areas: cpz, popis, m2
    postcodes: zip, code_municipality
    regions: kod_obce, nazov_oblasti
    reminders: kod_cislo_zmluvy, d_tlac_upom, typ_upom, dlzne_poistne
    """

    travel: DataFrame | None = None
    travellers: DataFrame | None = None
    homes: DataFrame | None = None
    areas: DataFrame | None = None
    postcodes: DataFrame | None = None
    regions: DataFrame | None = None
    reminders: DataFrame | None = None


# ---------------------------------------------------------------- travel


def travel_details(travel: DataFrame) -> DataFrame:
    """Distinct territory, risk type, luggage cover and variant per travel policy number."""
    return travel.select("cpz", "ins_territory", "risk_type", "luggage_ins_amt", "variant").distinct()


def travel_flags(travel: DataFrame) -> DataFrame:
    """Per policy number, the distinct travel flag tuples the fact carries."""
    d = travel_details(travel)
    return d.select(
        "cpz",
        flag(F.col("ins_territory") == K.EUROPE).alias("travel_ins_europe"),
        flag(F.col("risk_type") == K.RISK_TOURIST).alias("travel_ins_tourist"),
        flag(F.col("risk_type") == K.RISK_SPORT).alias("travel_ins_risksport"),
        flag(F.col("risk_type") == K.RISK_MANUAL).alias("travel_ins_manual_labor"),
        flag(F.col("risk_type") == K.RISK_NONMANUAL).alias("travel_ins_nonmanual_labor"),
        F.coalesce(F.col("luggage_ins_amt").cast(MONEY), F.lit(0).cast(MONEY)).alias("travel_ins_luggage_amt"),
        flag(F.col("variant").isin(*K.FAMILY_VARIANTS)).alias("travel_ins_family"),
        flag(F.col("variant").isin(*K.EXCLUSIVE_VARIANTS)).alias("travel_ins_exclusive"),
    ).distinct()


def insured_person_counts(travellers: DataFrame, dates: RunDates) -> DataFrame:
    """Per travel policy: insured persons, children (10-character birth number, under 18)
    split at 13, and seniors over 65 (any birth-number length).

    Ages come from the birth number's year digits only, as ``birth_number_age``
    defines them.  One grouped aggregate replaces three separate passes.
    """
    insured = travellers.where(F.col("osobavztah") == K.INSURED_RELATION).select(
        "cpz", "kod_rc", birth_number_age("kod_rc", dates.as_of).alias("age")
    )
    child = (F.length("kod_rc") == 10) & (F.col("age") < 18)

    def count(cond) -> F.Column:
        return F.sum(flag(cond)).cast("bigint")

    return insured.groupBy("cpz").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_insured"),
        count(child).alias("num_insured_children"),
        count(child & (F.col("age") < 13)).alias("num_insured_small_children"),
        count(child & (F.col("age") >= 13)).alias("num_insured_teen_children"),
        count(F.col("age") > 65).alias("num_insured_senior"),
    )


# ---------------------------------------------------------------- homes


def home_details(homes: DataFrame) -> DataFrame:
    """Home policy type, postcode, package, liability and pool flags per policy number."""
    return homes.select("cpz", "house_ins_type", "region_ins_reality", "flg_liability", "package_type", "flg_pool")


def home_region_lookup(homes: DataFrame, postcodes: DataFrame | None, regions: DataFrame | None) -> DataFrame:
    """Postcode to municipality to region per home policy, as four 0/1 regional flags.

    Both lookups are bounded by the country's postcodes and municipalities,
    so they are broadcast after a size check.
    """
    h = home_details(homes).select("cpz", "region_ins_reality")
    if postcodes is None or regions is None:
        region = F.lit(None).cast("string")
        j = h.select("cpz", region.alias("nazov_oblasti"))
    else:
        pc = postcodes.select(F.col("zip").alias("region_ins_reality"), "code_municipality")
        rg = regions.select(F.col("kod_obce").alias("code_municipality"), "nazov_oblasti")
        j = h.join(pc, "region_ins_reality", "left").join(rg, "code_municipality", "left")
    r = F.col("nazov_oblasti")
    return j.select(
        "cpz",
        flag(r == K.REGION_WEST).alias("household_property_ins_west"),
        flag(r == K.REGION_CENTRAL).alias("household_property_ins_middle"),
        flag(r == K.REGION_EAST).alias("household_property_ins_east"),
        flag(r == K.REGION_CAPITAL).alias("household_property_ins_capital"),
    )


def home_flags(homes: DataFrame, postcodes: DataFrame | None, regions: DataFrame | None) -> DataFrame:
    """Per policy number, the distinct home type, liability, pool and region tuples."""
    h = home_details(homes)
    typed = h.select(
        "cpz",
        *[flag(F.col("house_ins_type") == t).alias(f"household_property_ins_type{t}") for t in range(4)],
        F.coalesce(F.col("flg_liability").cast("int"), F.lit(0)).alias("flg_liability"),
        F.coalesce(F.col("flg_pool").cast("int"), F.lit(0)).alias("flg_pool"),
        "region_ins_reality",
    )
    if postcodes is None or regions is None:
        zeros = [F.lit(0).alias(f"household_property_ins_{r}") for r in ("west", "middle", "east", "capital")]
        return typed.select(*[c for c in typed.columns if c != "region_ins_reality"], *zeros).distinct()
    pc = postcodes.select(F.col("zip").alias("region_ins_reality"), "code_municipality")
    rg = regions.select(F.col("kod_obce").alias("code_municipality"), "nazov_oblasti")
    j = typed.join(pc, "region_ins_reality", "left").join(rg, "code_municipality", "left")
    r = F.col("nazov_oblasti")
    return j.select(
        "cpz",
        *[f"household_property_ins_type{t}" for t in range(4)],
        "flg_liability",
        "flg_pool",
        flag(r == K.REGION_WEST).alias("household_property_ins_west"),
        flag(r == K.REGION_CENTRAL).alias("household_property_ins_middle"),
        flag(r == K.REGION_EAST).alias("household_property_ins_east"),
        flag(r == K.REGION_CAPITAL).alias("household_property_ins_capital"),
    ).distinct()


def home_areas(areas: DataFrame) -> DataFrame:
    """Square metres per home policy under the eighteen fixed area labels, one column each.

    The label list is passed to the pivot, so Spark never scans for distinct
    labels; unknown labels are ignored and a missing label is NULL.
    """
    return widen(areas.select("cpz", "popis", F.col("m2").cast(MONEY).alias("m2")), ["cpz"], "popis", "m2", K.AREA_LABELS)


# ---------------------------------------------------------------- reminders


def recent_reminders(reminders: DataFrame, dates: RunDates) -> DataFrame:
    """Payment reminders printed in (M(-1), D], with the amount owed; all columns kept."""
    printed = parse_ymd("d_tlac_upom")
    return reminders.where(in_window(printed, dates.last_month, dates.as_of))


def reminder_flags(reminders: DataFrame, dates: RunDates) -> DataFrame:
    """Per policy number, the distinct (reminder, amount owed) tuples of recent reminders."""
    return (
        recent_reminders(reminders, dates)
        .select(
            F.col("kod_cislo_zmluvy").alias("cpz"),
            flag(F.col("typ_upom").isNotNull()).alias("reminder"),
            F.coalesce(F.col("dlzne_poistne").cast(MONEY), F.lit(0).cast(MONEY)).alias("sum_owed"),
        )
        .distinct()
    )


# ---------------------------------------------------------------- cards


def card_services(
    services: DataFrame, products: DataFrame, names: DataFrame, hierarchy: DataFrame, dates: RunDates
) -> DataFrame:
    """Earliest start and latest end per card and named card-travel product valid at D.

    A service counts when its product has type 16 or 136, a name valid at D
    and a parent product that also has a name valid at D.  Spells of one
    card and product are bridged into one span (gaps are not detected).
    """
    card_products = products.where(F.col("prod_type_cd").isin(*K.CARD_PRODUCT_TYPES)).select("prod_id").distinct()
    valid_names = as_of(names, dates.as_of, "prod_nm_start_dt", "prod_nm_end_dt").select("prod_id", "prod_nm_cz")
    parents = as_of(hierarchy, dates.as_of, "prod_hier_start_dt", "prod_hier_end_dt").select(
        F.col("prod_id").alias("parent_id"), F.col("child_prod_id").alias("prod_id")
    )
    named_parents = parents.join(
        valid_names.select(F.col("prod_id").alias("parent_id")), "parent_id"
    ).select("prod_id")
    rows = (
        services.select("card_id", "prod_id", "card_svc_start_dt", "card_svc_end_dt")
        .join(card_products, "prod_id")
        .join(valid_names, "prod_id")
        .join(named_parents, "prod_id")
    )
    spans = envelope(rows, ["card_id", "prod_nm_cz", "prod_id"], "card_svc_start_dt", "card_svc_end_dt")
    return spans.select(
        "card_id",
        "prod_id",
        "prod_nm_cz",
        F.col("card_svc_start_dt").alias("start_dt"),
        F.col("card_svc_end_dt").alias("end_dt"),
    )


def free_standard_products(prod_category: DataFrame) -> DataFrame:
    """Card products whose catalogue code is also listed under level-4 category 1122."""
    codes = prod_category.where(F.col("lvl4_category") == K.CARD_FREE_STANDARD_LVL4).select("prod_src_val")
    flagged = flag_match(prod_category.select("prod_id", "prod_src_val"), codes, "prod_src_val", "prod_src_val", "free")
    return flagged.where(F.col("free") == 1).select("prod_id").distinct()


# ---------------------------------------------------------------- life persons (older stored form)


def life_assured_direct(life_persons: DataFrame) -> DataFrame:
    """(cpz, customerid) of life-assured person rows that carry a customer id."""
    return life_persons.where(
        (F.col("person_type") == K.LIFE_ASSURED_TYPE) & F.col("customerid").isNotNull()
    ).select("cpz", "customerid")


def company_paid_direct(life_persons: DataFrame) -> DataFrame:
    """The stored links restricted to policies that have a company payer.

    A semi-join against the policies with at least one company payer row:
    each assured row is kept once, however many payer rows its policy has.
    """
    paid = life_persons.where((F.col("person_type") == K.PAYER_TYPE) & (F.col("sex") == K.COMPANY_SEX)).select("cpz")
    return life_assured_direct(life_persons).join(paid, "cpz", "left_semi")


def life_person_links(life_persons: DataFrame, person_map: DataFrame) -> DataFrame:
    """(cpz, customerid, i_company_paid) of life-assured persons, found by their birth number.

    ``person_map`` holds one customer per ``party_indiv_rc``.  Numbers are
    compared as exact text, so leading zeros count; the stored customer id is
    not read.
    """
    paid = (F.col("person_type") == K.PAYER_TYPE) & (F.col("sex") == K.COMPANY_SEX)
    payers = life_persons.where(paid).select("cpz").distinct().withColumn("i_company_paid", F.lit(1))
    assured = life_persons.where(F.col("person_type") == K.LIFE_ASSURED_TYPE).select("cpz", "ni_number").distinct()
    customers = person_map.select(F.col("party_indiv_rc").alias("ni_number"), "customerid")
    links = assured.join(customers, "ni_number").select("cpz", "customerid").distinct().join(payers, "cpz", "left")
    return links.select("cpz", "customerid", F.coalesce("i_company_paid", F.lit(0)).alias("i_company_paid"))

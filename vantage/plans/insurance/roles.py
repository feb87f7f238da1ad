"""Who is who: persons to customers, life-assured links, role flags, spine and households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import flag, normalize_key
from vantage.operators.aggregates import survivor
from vantage.operators.graph import connected_components
from vantage.operators.joins import on_spine, pair_roles
from vantage.operators.temporal import as_of
from vantage.plans.insurance import codes as K
from vantage.plans.insurance.staging import party_customer_map, policy_number_map
from vantage.sources.catalog import Sources


def valid_persons(party_indiv: DataFrame, dates: RunDates) -> DataFrame:
    """Person versions valid at D and not closed (a NULL close date is not open)."""
    return as_of(
        party_indiv, dates.as_of, "party_indiv_start_dt", "party_indiv_end_dt", close="party_indiv_close_dt"
    )


def person_customer_map(src: Sources, dates: RunDates) -> DataFrame:
    """One master customer per birth number among persons valid at D.

    Survivor order: lowest source system, then latest version start, then the
    lowest customer id so that ties resolve the same way on every run.
    """
    persons = src.party.where(F.col("party_subtp_cd") == K.PERSON).select("party_id", "src_syst_cd")
    versions = valid_persons(src.party_indiv, dates).select("party_id", "party_indiv_rc", "party_indiv_start_dt")
    edges = as_of(
        src.party_rltd.where(F.col("party_rltd_rsn_cd") == K.SAME_PARTY),
        dates.as_of,
        "party_rltd_start_dt",
        "party_rltd_end_dt",
    ).select(F.col("child_party_id").alias("party_id"), F.col("party_id").alias("customerid"))
    candidates = persons.join(versions, "party_id").join(edges, "party_id")
    best = survivor(
        candidates,
        ["party_indiv_rc"],
        [F.col("src_syst_cd").asc(), F.col("party_indiv_start_dt").desc(), F.col("customerid").asc()],
    )
    return best.select("party_indiv_rc", "customerid")


def policy_numbers(src: Sources) -> DataFrame:
    """Insurer contracts with their policy number: the reason-71 child's if any, else their own, normalised."""
    own = src.cont.where(F.col("src_syst_cd") == K.SRC_INSURER).select("cont_id", F.col("cont_acct").alias("own"))
    child = policy_number_map(src.cont, src.cont_rltd).withColumnRenamed("cont_acct", "child")
    return own.join(child, "cont_id", "left").select(
        "cont_id", normalize_key(F.coalesce("child", "own")).alias("cont_acct")
    )


def _valid_roles(src: Sources, dates: RunDates, role: int) -> DataFrame:
    return as_of(
        src.party_cont.where(F.col("party_role_cd") == role), dates.as_of, "party_cont_start_dt", "party_cont_end_dt"
    )


def assured_people(src: Sources, dates: RunDates) -> DataFrame:
    """Life-assured roles valid at D as (cont_id, customerid), matched on exact birth number."""
    roles = _valid_roles(src, dates, K.ROLE_LIFE_ASSURED).select("party_id", "cont_id")
    numbers = valid_persons(src.party_indiv, dates).select("party_id", "party_indiv_rc").where(
        F.col("party_indiv_rc").isNotNull()
    )
    rc_map = person_customer_map(src, dates)
    return roles.join(numbers, "party_id").join(rc_map, "party_indiv_rc").select("cont_id", "customerid")


def life_assured_links(src: Sources, dates: RunDates) -> DataFrame:
    """Distinct (policy number, customer) for persons in the life-assured role at D."""
    return assured_people(src, dates).join(policy_numbers(src), "cont_id").select("cont_acct", "customerid").distinct()


def company_paid_links(src: Sources, dates: RunDates) -> DataFrame:
    """Life-assured links on contracts whose payer at D is a company."""
    companies = src.party.where(F.col("party_subtp_cd") == K.COMPANY).select("party_id")
    paid = _valid_roles(src, dates, K.ROLE_PAYER).join(companies, "party_id").select("cont_id").distinct()
    return (
        assured_people(src, dates)
        .join(paid, "cont_id", "left_semi")
        .join(policy_numbers(src), "cont_id")
        .select("cont_acct", "customerid")
        .distinct()
    )


def in_force(staged: DataFrame, dates: RunDates) -> DataFrame:
    """Staged rows active, started, not ended and not cancelled (own date only) at D."""
    d = F.lit(dates.as_of)
    c = F.col("canceled_dt")
    return staged.where(
        (F.col("active") == 1)
        & (F.col("start_dt") <= d)
        & (F.col("end_dt") > d)
        & (c.isNull() | (c > d))
    )


def role_flag(links: DataFrame, staged: DataFrame, dates: RunDates, name: str) -> DataFrame:
    """1 per customer linked to a policy number that is in force at D."""
    keys = in_force(staged, dates).select("cont_acct").where(F.col("cont_acct").isNotNull())
    return links.join(keys, "cont_acct", "left_semi").select("customerid").distinct().withColumn(name, F.lit(1))


def role_flags(src: Sources, staged: DataFrame, dates: RunDates) -> DataFrame:
    """Per customer: ``i_life_assured_ins`` and ``i_key_employee_ins`` in one pass.

    Life-assured links carry a flag for contracts with a company payer, so
    both flags come from one semi-join against the policy numbers in force
    and one grouped maximum, instead of two separate link computations.
    """
    companies = src.party.where(F.col("party_subtp_cd") == K.COMPANY).select("party_id")
    paid = (
        _valid_roles(src, dates, K.ROLE_PAYER)
        .join(companies, "party_id", "left_semi")
        .select("cont_id")
        .distinct()
        .withColumn("company_paid", F.lit(1))
    )
    linked = (
        assured_people(src, dates)
        .join(policy_numbers(src), "cont_id")
        .join(paid, "cont_id", "left")
        .select("cont_acct", "customerid", F.coalesce("company_paid", F.lit(0)).alias("company_paid"))
    )
    keys = in_force(staged, dates).select("cont_acct").where(F.col("cont_acct").isNotNull()).distinct()
    hits = linked.join(keys, "cont_acct", "left_semi")
    return hits.groupBy("customerid").agg(
        F.max("company_paid").cast("int").alias("i_key_employee_ins"),
        F.lit(1).alias("i_life_assured_ins"),
    )


def role_pairs(party_cont: DataFrame, dates: RunDates) -> DataFrame:
    """Holder and payer at D on the same contract, and whether they are the same party."""
    valid = as_of(party_cont, dates.as_of, "party_cont_start_dt", "party_cont_end_dt")
    pairs = pair_roles(
        valid, "cont_id", "party_role_cd", "party_id", K.ROLE_HOLDER, K.ROLE_PAYER, ("holder_party_id", "payer_party_id")
    )
    return pairs.select("*", flag(F.col("holder_party_id") == F.col("payer_party_id")).alias("same_party"))


def customer_spine(client_base: DataFrame, dates: RunDates) -> DataFrame:
    """Spine rows of the as-of month, stored repeats kept."""
    return client_base.where(F.col("month_id") == dates.month_id).select("month_id", "customerid")


def spine_holdings(src: Sources, dates: RunDates) -> DataFrame:
    """Every spine customer with its mapped insurer parties and held contracts (0 when none)."""
    spine = customer_spine(src.client_base, dates).select("customerid").distinct()
    parties = party_customer_map(src.party, src.party_rltd, dates).select("customerid", "party_id").distinct()
    holders = as_of(
        src.party_cont.where(F.col("party_role_cd") == K.ROLE_HOLDER), dates.as_of, "party_cont_start_dt", "party_cont_end_dt"
    ).select("party_id", "cont_id")
    n_parties = parties.groupBy("customerid").agg(F.count(F.lit(1)).alias("n_parties"))
    n_held = (
        parties.join(holders, "party_id")
        .select("customerid", "cont_id")
        .distinct()
        .groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("n_held"))
    )
    facts = n_parties.join(n_held, "customerid", "full")
    zero = F.lit(0).cast("bigint")
    return on_spine(spine, "customerid", facts, {"n_parties": zero, "n_held": zero}).select(
        "customerid", F.col("n_parties").cast("bigint"), F.col("n_held").cast("bigint")
    )


def household_groups(party_rltd: DataFrame, dates: RunDates) -> DataFrame:
    """Connected components of household edges valid at D (group id = smallest member)."""
    edges = as_of(
        party_rltd.where(F.col("party_rltd_rsn_cd") == K.HOUSEHOLD), dates.as_of, "party_rltd_start_dt", "party_rltd_end_dt"
    )
    cc = connected_components(edges, "party_id", "child_party_id")
    return cc.select(
        F.col("node").alias("party_id"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def store_links(links: DataFrame, dates: RunDates, path: str) -> None:
    """Store one run's links under ``as_of_dt = D``, replacing that date's rows on a rerun, even by none."""
    from vantage.sources.sinks import replace_partition

    out = links.select(F.lit(dates.as_of).alias("as_of_dt"), "cont_acct", "customerid")
    replace_partition(out, path, "as_of_dt", dates.as_of.isoformat())


def read_links(spark, path: str) -> DataFrame:
    """The stored links table: (as_of_dt, cont_acct, customerid)."""
    stored = spark.read.parquet(path)
    return stored.select(F.col("as_of_dt").cast("date").alias("as_of_dt"), "cont_acct", "customerid")

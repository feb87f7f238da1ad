"""Staging: customers, policy numbers, statuses, measures and the staged contract table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import flag, normalize_key, strict_least
from vantage.functions.protect import protect_column, run_key, unprotect_column
from vantage.operators.temporal import as_of, drop_where
from vantage.plans.insurance import codes as K
from vantage.sources.catalog import Sources
from vantage.sources.sinks import materialize


def party_customer_map(party: DataFrame, party_rltd: DataFrame, dates: RunDates) -> DataFrame:
    """Insurer-system parties with their master customer over same-party edges valid at D.

    One row per (party, valid edge): repeated edges repeat, two live parents give two rows.
    """
    edges = as_of(
        party_rltd.where(F.col("party_rltd_rsn_cd") == K.SAME_PARTY),
        dates.as_of,
        "party_rltd_start_dt",
        "party_rltd_end_dt",
    ).select(F.col("party_id").alias("customerid"), F.col("child_party_id").alias("party_id"))
    insurer = party.where(F.col("src_syst_cd") == K.SRC_INSURER).select(
        "party_id", "party_src_val", F.col("party_subtp_cd").alias("typ")
    )
    return insurer.join(edges, "party_id").select("customerid", "party_id", "party_src_val", "typ")


def policy_number_map(cont: DataFrame, cont_rltd: DataFrame) -> DataFrame:
    """Distinct (parent contract, child's policy number) over insurer reason-71 edges."""
    edges = cont_rltd.where(
        (F.col("etl_src_syst_cd") == K.SRC_INSURER) & (F.col("cont_rltd_rsn_cd") == K.CHILD_HOLDS_NUMBER)
    ).select("cont_id", F.col("child_cont_id"))
    children = cont.where(F.col("src_syst_cd") == K.SRC_INSURER).select(
        F.col("cont_id").alias("child_cont_id"), "cont_acct"
    )
    return edges.join(children, "child_cont_id").select("cont_id", "cont_acct").distinct()


def open_flag(status: Column) -> Column:
    """1 unless the status is the cancelled text or missing.

    The three "not yet verified / faulty / returned" statuses count as open:
    the feature definitions treat only a cancelled or missing status as closed.
    """
    return flag(~status.isin(K.CANCELLED_STATUS))


def status_lookup(cont_gen: DataFrame, dates: RunDates) -> DataFrame:
    """Distinct status codes and texts of versions valid at D with their open flag."""
    valid = as_of(cont_gen, dates.as_of, "cont_gen_start_dt", "cont_gen_end_dt")
    return (
        valid.select("cont_stat_type_cd", "cont_stat_type_ds")
        .distinct()
        .withColumn("open_flag", open_flag(F.col("cont_stat_type_ds")))
    )


def eligible_contracts(cont: DataFrame) -> DataFrame:
    """Insurer contracts of type 3, or type 2 held on a single account."""
    return cont.where(
        (F.col("src_syst_cd") == K.SRC_INSURER)
        & (
            (F.col("cont_type_cd") == 3)
            | ((F.col("cont_type_cd") == 2) & (F.col("cont_single_acct_in") == "Y"))
        )
    )


def _measures(cont_val: DataFrame, dates: RunDates) -> DataFrame:
    """Largest valid amount or date per contract and measure, and all cancellation dates, one row per contract.

    Aggregated before any join: the partial aggregate runs map-side, so a
    contract re-rated millions of times costs one row per task after the scan.
    """
    valid = as_of(cont_val, dates.as_of, "cont_val_start_dt", "cont_val_end_dt").where(
        F.col("meas_cd").isin(
            K.INSTALMENT, K.YEARLY_PREMIUM, K.CAPITAL, K.ENTRY_DATE, K.FIRST_PAYMENT_DATE, K.CANCELLATION_DATE
        )
    )

    def amount(code: int) -> Column:
        return F.max(F.when(F.col("meas_cd") == code, F.col("cont_val_am")))

    def when_dt(code: int) -> Column:
        return F.max(F.when(F.col("meas_cd") == code, F.col("cont_val_dt")))

    return valid.groupBy("cont_id").agg(
        amount(K.INSTALMENT).alias("payment_value"),
        amount(K.YEARLY_PREMIUM).alias("premium"),
        amount(K.CAPITAL).alias("capital_value"),
        when_dt(K.ENTRY_DATE).alias("entry_dt"),
        when_dt(K.FIRST_PAYMENT_DATE).alias("first_payment_dt"),
        F.collect_set(F.when(F.col("meas_cd") == K.CANCELLATION_DATE, F.col("cont_val_dt"))).alias("cancel_dts"),
    )


def contract_measures(cont: DataFrame, cont_val: DataFrame, dates: RunDates) -> DataFrame:
    """Per eligible insurer contract: instalment, premium, capital, entry and first payment dates at D."""
    m = _measures(cont_val, dates).drop("cancel_dts")
    return eligible_contracts(cont).select("cont_id").join(m, "cont_id", "left")


def insurer_catalogue(prod_category: DataFrame) -> DataFrame:
    """Insurer catalogue rows by product id; the catalogue is fixed-size, broadcast after a size check."""
    return prod_category.where(F.col("src_syst_cd") == K.SRC_INSURER).select("prod_id", "prod_src_val")


STAGED_COLUMNS = (
    "customerid",
    "cont_id",
    "cont_acct",
    "prod_src_val",
    "active",
    "status",
    "canceled_dt",
    "sign_dt",
    "start_dt",
    "end_dt",
    "payment_value",
    "premium",
    "capital_value",
    "first_payment_dt",
    "typ",
)


def staged_contracts(src: Sources, dates: RunDates, keep_stored_acct: bool = False) -> DataFrame:
    """Per customer and eligible insurer contract held at D, as the monthly job stages them.

    Party side (keyed by party id): insurer parties, their valid same-party
    edge to a master customer and their valid holder roles.  Contract side
    (keyed by contract id): eligible contracts, the version valid at D, the
    catalogue entry, the child's policy number and the measures.  Every join
    is an equi-join with validity tests applied to each side beforehand, so
    the optimizer pushes them into the scans.  ``keep_stored_acct`` adds
    ``stored_acct``, the chosen policy number before normalisation.
    """
    d = dates.as_of
    customers = party_customer_map(src.party, src.party_rltd, dates).select("customerid", "party_id", "typ")
    holders = as_of(
        src.party_cont.where(F.col("party_role_cd") == K.ROLE_HOLDER),
        d,
        "party_cont_start_dt",
        "party_cont_end_dt",
    ).select("party_id", "cont_id")
    held = customers.join(holders, "party_id").select("customerid", "cont_id", "typ")

    versions = as_of(src.cont_gen, d, "cont_gen_start_dt", "cont_gen_end_dt").select(
        "cont_id",
        "prod_id",
        F.col("cont_stat_type_ds").alias("status"),
        "cont_stat_start_dt",
        F.col("cont_gen_sign_dt").alias("sign_dt"),
        F.col("cont_gen_open_dt").alias("start_dt"),
        F.col("cont_gen_matur_dt").alias("end_dt"),
    )
    contracts = (
        eligible_contracts(src.cont)
        .select("cont_id", F.col("cont_acct").alias("own_acct"))
        .join(versions, "cont_id")
        .join(insurer_catalogue(src.prod_category), "prod_id")
        .join(policy_number_map(src.cont, src.cont_rltd).withColumnRenamed("cont_acct", "child_acct"), "cont_id", "left")
        .join(_measures(src.cont_val, dates), "cont_id", "left")
    )
    staged = held.join(contracts, "cont_id")
    staged = drop_where(
        staged,
        (F.col("status") == K.CANCELLED_STATUS)
        & ((F.col("cont_stat_start_dt") < F.lit(dates.horizon)) | (F.col("end_dt") < F.lit(dates.horizon))),
    )
    # Of several cancellation dates, the latest one before D and before maturity counts.
    passed = F.filter("cancel_dts", lambda c: c < strict_least(F.lit(d), F.col("end_dt")))
    extra = [F.coalesce("child_acct", "own_acct").alias("stored_acct")] if keep_stored_acct else []
    return staged.select(
        "customerid",
        "cont_id",
        normalize_key(F.coalesce("child_acct", "own_acct")).alias("cont_acct"),
        "prod_src_val",
        open_flag(F.col("status")).alias("active"),
        "status",
        F.array_max(passed).alias("canceled_dt"),
        "sign_dt",
        "start_dt",
        "end_dt",
        "payment_value",
        "premium",
        F.coalesce("capital_value", F.lit(0).cast("decimal(18,2)")).alias("capital_value"),
        "first_payment_dt",
        "typ",
        *extra,
    )


def stored_once(rows: DataFrame) -> DataFrame:
    """``rows`` computed once for several readers; only their tokens of the policy numbers are stored."""
    key = run_key()
    stored = materialize(protect_column(rows, "cont_acct", key))
    return unprotect_column(stored, "cont_acct", key).select(*rows.columns)

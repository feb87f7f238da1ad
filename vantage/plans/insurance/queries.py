"""Ready-to-run jobs over a data root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one parquet table per raw table name.  The
as-of date and history horizon default to the typical monthly run
(``RunDates()``) and can be passed explicitly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.config import RunDates, scratch_path
from vantage.functions.columns import birth_number_age, flag, normalize_key
from vantage.functions.protect import protect_column, rekey_protected, run_key, unprotect_column
from vantage.operators.aggregates import survivor
from vantage.operators.temporal import as_of, drop_where, join_as_of, window_flags
from vantage.plans.insurance import codes as K
from vantage.plans.insurance import cover, feeds, holdings, roles, staging
from vantage.sources.catalog import Sources, load_sources
from vantage.sources.sinks import materialize

DEFAULT = RunDates()


def _src(spark: SparkSession, root: str) -> Sources:
    return load_sources(spark, root)


def _staged(src: Sources, dates: RunDates) -> DataFrame:
    return staging.staged_contracts(src, dates)


def _cancellations(src: Sources, dates: RunDates) -> DataFrame:
    return feeds.contract_cancellations(_staged(src, dates), src.cancel_feed, dates)


# ---------------------------------------------------------------- versioned tables


def valid_as_of_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Person versions valid and not closed at D."""
    return roles.valid_persons(_src(spark, root).party_indiv, dates)


def as_of_join_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Every insurer contract with its term versions valid at D, or NULL terms when none is."""
    src = _src(spark, root)
    cont = src.cont.where(F.col("src_syst_cd") == K.SRC_INSURER).select("cont_id", "cont_acct")
    gen = src.cont_gen.select(
        "cont_id", "prod_id", "cont_gen_open_dt", "cont_gen_matur_dt", "cont_gen_start_dt", "cont_gen_end_dt"
    )
    j = join_as_of(cont, gen, "cont_id", dates.as_of, "cont_gen_start_dt", "cont_gen_end_dt", how="left")
    return j.select("cont_id", "cont_acct", "prod_id", "cont_gen_open_dt", "cont_gen_matur_dt", "cont_gen_start_dt")


def best_row_per_key_query(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's latest term version: latest start, then latest end, then smallest product."""
    gen = _src(spark, root).cont_gen
    best = survivor(
        gen,
        ["cont_id"],
        [F.col("cont_gen_start_dt").desc(), F.col("cont_gen_end_dt").desc(), F.col("prod_id").asc()],
    )
    return best.select("cont_id", "cont_gen_start_dt", "cont_gen_end_dt", "prod_id", "cont_stat_type_ds")


def span_envelope_query(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: earliest version start, latest version end, distinct version starts."""
    gen = _src(spark, root).cont_gen
    return gen.groupBy("cont_id").agg(
        F.min("cont_gen_start_dt").alias("first_start"),
        F.max("cont_gen_end_dt").alias("last_end"),
        F.count_distinct("cont_gen_start_dt").cast("bigint").alias("n_versions"),
    )


def horizon_filter_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Versions valid at D minus cancelled ones whose status start or maturity predates H."""
    gen = as_of(_src(spark, root).cont_gen, dates.as_of, "cont_gen_start_dt", "cont_gen_end_dt")
    h = F.lit(dates.horizon)
    kept = drop_where(
        gen,
        (F.col("cont_stat_type_ds") == K.CANCELLED_STATUS)
        & ((F.col("cont_stat_start_dt") < h) | (F.col("cont_gen_matur_dt") < h)),
    )
    return kept.select("cont_id", "cont_gen_start_dt", "cont_stat_type_ds", "cont_gen_matur_dt")


def status_lookup_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return staging.status_lookup(_src(spark, root).cont_gen, dates)


def contract_measures_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return staging.contract_measures(src.cont, src.cont_val, dates)


def birth_number_ages_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Age at D's year from each valid person's birth number, with the job's age bands."""
    persons = roles.valid_persons(_src(spark, root).party_indiv, dates).where(F.col("party_indiv_rc").isNotNull())
    age = birth_number_age("party_indiv_rc", dates.as_of)
    withage = persons.select("party_id", "party_indiv_rc", age.alias("age"))
    child = (F.length("party_indiv_rc") == 10) & (F.col("age") < 18)
    return withage.select(
        "party_id",
        "party_indiv_rc",
        "age",
        flag(child).alias("child"),
        flag(child & (F.col("age") < 13)).alias("small_child"),
        flag(child & (F.col("age") >= 13)).alias("teen"),
        flag(F.col("age") > 65).alias("senior"),
    )


# ---------------------------------------------------------------- customers and contracts


def party_customer_map_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return staging.party_customer_map(src.party, src.party_rltd, dates)


def policy_number_map_query(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return staging.policy_number_map(src.cont, src.cont_rltd)


def normalize_key_query(spark: SparkSession, root: str) -> DataFrame:
    cont = _src(spark, root).cont.where(F.col("src_syst_cd") == K.SRC_INSURER)
    return cont.select("cont_id", "cont_acct", normalize_key("cont_acct").alias("cont_acct_norm"))


def staged_contracts_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """The staged contract table, materialised once with protected policy numbers.

    Only tokens are written to the checkpoint; the clear numbers are restored
    in the projection that returns the rows.
    """
    key = run_key()
    stored = materialize(protect_column(_staged(_src(spark, root), dates), "cont_acct", key))
    return unprotect_column(stored, "cont_acct", key).select(*staging.STAGED_COLUMNS)


def contract_cancellations_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return _cancellations(_src(spark, root), dates)


def in_force_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    staged = _staged(_src(spark, root), dates)
    return roles.in_force(staged, dates).select("customerid", "cont_id", "cont_acct").distinct()


def customer_spine_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.customer_spine(_src(spark, root).client_base, dates)


def month_snapshot_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Spine rows of the months at offsets 0, -1 and -3 from the as-of month."""
    base = _src(spark, root).client_base
    keys = {n: dates.month_key(n) for n in (0, -1, -3)}
    rows = base.where(F.col("month_id").isin(*keys.values()))
    offset = F.lit(None).cast("int")
    for n, k in keys.items():
        offset = F.when(F.col("month_id") == k, F.lit(n)).otherwise(offset)
    # Offsets map to distinct months, so each stored row belongs to exactly one offset.
    return rows.select(offset.alias("offset"), "month_id", "customerid")


def month_range_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Per customer, distinct spine months among the 2 and the 11 months before the as-of month."""
    base = _src(spark, root).client_base
    y_lo, q_lo, hi = dates.month_key(-11), dates.month_key(-2), dates.month_key(-1)
    rows = base.where(F.col("month_id").between(y_lo, hi)).select("customerid", "month_id").distinct()
    return rows.groupBy("customerid").agg(
        F.sum(flag(F.col("month_id") >= q_lo)).cast("bigint").alias("months_q"),
        F.count(F.lit(1)).cast("bigint").alias("months_y"),
    )


def spine_join_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.spine_holdings(_src(spark, root), dates)


def role_self_join_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.role_pairs(_src(spark, root).party_cont, dates)


def household_groups_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.household_groups(_src(spark, root).party_rltd, dates)


def person_customer_map_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.person_customer_map(_src(spark, root), dates)


def life_assured_links_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.life_assured_links(_src(spark, root), dates)


def company_paid_links_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return roles.company_paid_links(_src(spark, root), dates)


def life_assured_flag_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    links = roles.life_assured_links(src, dates)
    return roles.role_flag(links, _staged(src, dates), dates, "i_life_assured_ins")


def key_employee_flag_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    links = roles.company_paid_links(src, dates)
    return roles.role_flag(links, _staged(src, dates), dates, "i_key_employee_ins")


def customer_features_minimal_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return holdings.customer_features_minimal(_staged(src, dates), src.client_base, dates)


def count_distinct_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return holdings.count_distinct(_staged(_src(spark, root), dates))


def guarded_ratio_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return holdings.guarded_ratio(_staged(_src(spark, root), dates))


def capped_recency_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return holdings.capped_recency(_cancellations(_src(spark, root), dates), dates)


def membership_flag_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return holdings.membership_flags(_staged(src, dates), src.prod_category)


def interval_overlap_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return holdings.interval_overlap(_cancellations(src, dates), src.prod_category, dates)


def card_tariff_prices_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return holdings.card_tariff_prices(_staged(_src(spark, root), dates), dates)


def product_line_holdings_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return holdings.product_line_holdings(_cancellations(src, dates), src.prod_category, dates)


def approx_customers_per_line_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return holdings.approx_customers_per_line(_staged(src, dates), src.prod_category)


def portfolio_by_month_query(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return holdings.portfolio_by_month(src.cont, src.cont_gen, src.cont_val, src.prod_category, src.client_base)


def loss_ratio_query(spark: SparkSession, root: str, years: range = range(2021, 2025)) -> DataFrame:
    return holdings.loss_ratio(_src(spark, root), years)


# ---------------------------------------------------------------- feeds and audits


def recent_claims_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return feeds.recent_claims(_src(spark, root).claim_feed, dates)


def claim_row_flags_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    return feeds.claim_row_flags(feeds.recent_claims(_src(spark, root).claim_feed, dates), dates)


def claim_payout_pivot_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.claim_payout_pivot(_src(spark, root).claim_feed)


def payout_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.payout_quantiles(_src(spark, root).claim_feed)


def top_claim_policies_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.top_claim_policies(_src(spark, root).claim_feed)


def late_arrivals_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.late_arrivals(_src(spark, root).claim_feed)


def trailing_window_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Claim reports flagged under the three last-month window conventions."""
    claims = feeds.parse_claim_dates(_src(spark, root).claim_feed).where(F.col("reported_dt").isNotNull())
    flagged = window_flags(
        claims.select("cpz", "reported_dt"),
        "reported_dt",
        dates.last_month,
        dates.as_of,
        {"in_left_open": "left_open", "in_closed": "closed", "in_both_open": "open"},
    )
    return flagged


def distinct_sample_query(spark: SparkSession, root: str) -> DataFrame:
    return feeds.distinct_keys_sample(_src(spark, root).cancel_feed, "kod_cislo_zmluvy", 20)


def feed_date_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with impossible date text, stored apart from the clean rows and read back."""

    src = _src(spark, root)
    return feeds.split_feeds(src.claim_feed, src.cancel_feed, scratch_path(spark, "feed-quarantine"))


def key_format_profile_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    staged = staging.staged_contracts(src, dates, keep_stored_acct=True)
    frames = {"staged": staged, "claims": src.claim_feed}
    cols = {"staged": "stored_acct", "claims": "cpz"}
    for feed in K.CANCEL_FEEDS:
        frames[feed] = src.cancel_feed.where(F.col("feed_cd") == feed)
        cols[feed] = "kod_cislo_zmluvy"
    return feeds.key_format_profile(cols, frames)


def fill_rate_audit_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    staged = _staged(src, dates)
    return feeds.fill_rate(staged, feeds.contract_cancellations(staged, src.cancel_feed, dates))


def normalization_impact_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    staged = _staged(src, dates)
    plain = feeds.contract_cancellations(staged, src.cancel_feed, dates)
    normalised_feed = src.cancel_feed.withColumn("kod_cislo_zmluvy", normalize_key("kod_cislo_zmluvy"))
    normalised = feeds.contract_cancellations(staged, normalised_feed, dates)
    return feeds.normalization_impact(plain, normalised)


def new_key_diff_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    staged = _staged(src, dates)
    return feeds.newly_matched(feeds.contract_cancellations(staged, src.cancel_feed, dates), staged)


def feed_join_fanout_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    src = _src(spark, root)
    return feeds.feed_join_fanout(_staged(src, dates), src.cancel_feed)


# ---------------------------------------------------------------- protection


PROTECTED_COLUMNS = ("customerid", "cont_id", "cont_acct", "prod_src_val", "active", "premium")


def protect_policy_numbers_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Staged rows with the policy number replaced by a deterministic reversible token."""
    staged = _staged(_src(spark, root), dates).select(*PROTECTED_COLUMNS)
    out = protect_column(staged, "cont_acct", run_key(), out="cont_acct_token")
    return out.select("customerid", "cont_id", "cont_acct_token", "prod_src_val", "active", "premium")


def unprotect_policy_numbers_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Clear policy numbers restored from the tokens of ``protect_policy_numbers``."""
    tokens = protect_policy_numbers_query(spark, root, dates)
    out = unprotect_column(tokens, "cont_acct_token", run_key(), out="cont_acct")
    return out.select(*PROTECTED_COLUMNS)


def rekey_protected_query(spark: SparkSession, root: str) -> DataFrame:
    """Insurer policy numbers protected as delivered, then rekeyed to their normalised form."""
    key = run_key()
    cont = _src(spark, root).cont.where(F.col("src_syst_cd") == K.SRC_INSURER).select("cont_id", "cont_acct")
    protected = protect_column(cont, "cont_acct", key)
    return rekey_protected(protected, "cont_acct", key, out="cont_acct_token").select("cont_id", "cont_acct_token")


def raw_source_load_query(spark: SparkSession, root: str) -> DataFrame:
    from vantage.sources.catalog import raw_source_load

    return raw_source_load(spark, root)


# ---------------------------------------------------------------- the monthly job


def policy_facts_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """The 79-column policy fact at D (detail feeds absent from ``root`` default to 0)."""
    from vantage.plans.insurance import facts

    src = _src(spark, root)
    return facts.policy_facts(_cancellations(src, dates), src.prod_category, src.claim_feed, dates)


def customer_month_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Per spine customer: the 113 current-month aggregates over its fact rows."""
    from vantage.plans.insurance import monthly

    src = _src(spark, root)
    staged = monthly.staged_once(src, dates)
    facts = monthly.stored_facts(monthly.monthly_facts(src, dates, staged=staged))
    return monthly.customer_month(src.client_base, facts, dates)


def customer_claim_features_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Per spine customer: last month's reported, occurred, denied and paid claims and payout."""
    cols = ("c_claim_ins_m", "c_event_ins_m", "c_claim_denied_ins_m", "c_payout_ins_m", "sum_payout_ins_m")
    return customer_month_query(spark, root, dates).select("month_id", "customerid", *cols)


def _history(spark: SparkSession, root: str, dates: RunDates, offsets: list[int]) -> DataFrame:
    """Stored feature months ``D + offset`` built by a backfill into a new table; returns the stored table."""
    from vantage.plans.insurance import monthly

    src = _src(spark, root)
    path = monthly.default_store(spark)
    monthly.backfill(src, [monthly.month_dates(dates, n) for n in offsets], path)
    return monthly.read_history(spark, path)


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The features that earlier monthly runs stored."""
    return spark.read.parquet(f"{root.rstrip('/')}/feature_history.parquet")


def prev_month_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Each customer's stored number of active policies one month before D."""
    from vantage.plans.insurance import monthly

    return monthly.prev_month(_stored_features(spark, root), dates)


def prev_quarter_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Each customer's stored yearly premium three months before D."""
    from vantage.plans.insurance import monthly

    return monthly.prev_quarter(_stored_features(spark, root), dates)


def history_quarter_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Ten aggregates per customer over the two stored months before D."""
    from vantage.plans.insurance import monthly

    return monthly.history_quarter(_stored_features(spark, root), dates)


def history_year_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Eleven aggregates per customer over the eleven stored months before D."""
    from vantage.plans.insurance import monthly

    return monthly.history_year(_stored_features(spark, root), dates)


def running_year_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """The yearly features of ``history_year_query``, from totals that were rolled forward month by month."""
    from vantage.plans.insurance import monthly, running_year

    path = scratch_path(spark, "yearly-totals")
    months = [monthly.month_dates(dates, n) for n in range(1 - running_year.YEAR, 1)]
    running_year.roll_forward(spark, _stored_features(spark, root), months, path)
    return running_year.running_year(spark, path, dates)


def feature_assembly_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """The 141 ordered features at D, assembled over the three stored months before it."""
    from vantage.plans.insurance import monthly

    history = _history(spark, root, dates, [-3, -2, -1])
    return monthly.insurance_features(_src(spark, root), dates, history)


def insurance_features_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """The whole monthly job at D, stored as month partition ``yyyyMM`` and read back."""
    from vantage.plans.insurance import monthly

    src = _src(spark, root)
    return monthly.run_month(src, dates, monthly.default_store(spark))


def insurance_features_backfill_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """The monthly job for the quarter ending at D, oldest month first, every month stored and read back."""
    return _history(spark, root, dates, [-2, -1, 0])


def feature_backfill_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Policies, premium and their changes per customer for the twelve months up to D, each built on the ones before."""
    from vantage.plans.insurance import customer_history, monthly

    path = scratch_path(spark, "customer-history")
    months = [monthly.month_dates(dates, n) for n in range(-11, 1)]
    customer_history.backfill(_src(spark, root), months, path)
    return customer_history.read_customer_history(spark, path)


def home_exposure_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Insured homes, their area, premium and last year's payouts per region and home type."""
    from vantage.plans.insurance.exposure import home_exposure
    from vantage.sources.details import DetailTables

    src = _src(spark, root)
    return home_exposure(_staged(src, dates), DetailTables(spark, root).feeds(), src.claim_feed, dates)


# ---------------------------------------------------------------- days of cover


def claim_cover_check_query(spark: SparkSession, root: str) -> DataFrame:
    """Every policy number and day with claims, set against the contract terms valid on that day."""
    return cover.claim_cover_check(_src(spark, root))


def cover_gaps_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Per customer, every stretch of days without any policy since the first one."""
    return cover.cover_gaps(_src(spark, root), dates)


def earned_premium_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Per month since 2012 and product line, the premium earned day by day while contracts were in cover."""
    return cover.earned_premium(_src(spark, root), date(2012, 1, 1), dates.as_of)


# ---------------------------------------------------------------- cancellations to come


def cancellation_training_set_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Stored features of insured customers, and whether they cancelled a policy within three months.

    The months end where the outcome is known by D.
    """
    from vantage.plans.insurance.cancellation_risk import with_outcomes

    cancellations = _cancellations(_src(spark, root), dates).select("customerid", "canceled_dt")
    return with_outcomes(_stored_features(spark, root), cancellations, dates.month_key(-11), dates.month_key(-3))


def cancellation_risk_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Each insured customer's chance to cancel in the quarter up to D, learnt from months whose outcome was known before it."""
    from vantage.plans.insurance.cancellation_risk import cancellation_risk

    rows = materialize(cancellation_training_set_query(spark, root, dates))
    return cancellation_risk(rows, dates.month_key(-6), dates.month_key(-3))


# ---------------------------------------------------------------- reach and lost numbers


def insured_reach_query(spark: SparkSession, root: str) -> DataFrame:
    """Different insured customers in every range of stored months, from one stored summary per month."""
    from vantage.plans.insurance import reach

    path = scratch_path(spark, "insured-customers")
    reach.store_summaries(_stored_features(spark, root), path)
    return reach.reach(spark, path)


def unmatched_number_repair_query(spark: SparkSession, root: str) -> DataFrame:
    """Contract numbers that the feeds' unknown policy numbers may stand for."""
    from vantage.plans.insurance.number_repair import repair_numbers

    src = _src(spark, root)
    details = spark.read.parquet(f"{root.rstrip('/')}/policy_detail.parquet")
    rows = src.claim_feed.select(F.col("cpz").alias("feed_number"))
    rows = rows.unionAll(src.cancel_feed.select("kod_cislo_zmluvy")).unionAll(details.select("cpz"))
    return repair_numbers(rows, cover.contract_numbers(src))


# ---------------------------------------------------------------- streams and stored links


def _stream(spark: SparkSession, root: str, table: str):
    from vantage.sources.catalog import table_path
    from vantage.sources.schemas import SCHEMAS
    from vantage.streaming.feeds import StreamPaths, stream_source

    source = stream_source(spark, table_path(root, table), SCHEMAS[table])
    return source, StreamPaths(scratch_path(spark, f"stream-{table}"))


def claims_stream_monthly_query(spark: SparkSession, root: str) -> DataFrame:
    """Per policy number and report month, count and payout of claim rows that arrived on time."""
    from vantage.streaming.feeds import claims_stream_monthly

    source, paths = _stream(spark, root, "claim_feed")
    return claims_stream_monthly(spark, source, paths)


def claims_stream_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    """The claim feed ingested as a stream with exact repeated rows dropped."""
    from vantage.streaming.feeds import claims_stream_dedup

    source, paths = _stream(spark, root, "claim_feed")
    return claims_stream_dedup(spark, source, paths)


def cancel_stream_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivered cancellation date per policy number and feed, upserted from a stream."""
    from vantage.streaming.feeds import cancel_stream_upsert

    source, paths = _stream(spark, root, "cancel_feed")
    return cancel_stream_upsert(spark, source, paths)


def life_assured_links_store_query(spark: SparkSession, root: str, dates: RunDates = DEFAULT) -> DataFrame:
    """Life-assured links stored per as-of date for D, the month before and D again (a rerun)."""
    from vantage.plans.insurance.monthly import month_dates

    src = _src(spark, root)
    path = scratch_path(spark, "life-assured-links")
    for d in (dates, month_dates(dates, -1), dates):
        roles.store_links(roles.life_assured_links(src, d), d, path)
    return roles.read_links(spark, path)

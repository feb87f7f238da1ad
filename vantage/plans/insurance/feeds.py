"""Cancellation and claim feeds: parsing, windows, enrichment and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import col, flag, is_bad_ymd, is_clean_key, month_key, parse_ymd
from vantage.operators.aggregates import sum_if, top_k
from vantage.operators.temporal import in_window
from vantage.plans.insurance import codes as K

MONEY_SUM = "decimal(28,2)"
CLAIM_DATES = ("d_vzniku_pu", "dat_hlasenia_pu", "d_revidacie")


# ---------------------------------------------------------------- cancellations


def feed_dates(cancel_feed: DataFrame, feed: str) -> DataFrame:
    """Rows of one cancellation feed as (policy number, parsed date)."""
    return cancel_feed.where(F.col("feed_cd") == feed).select(
        F.col("kod_cislo_zmluvy").alias(f"__key_{feed}"),
        parse_ymd("d_storna").alias(f"__dt_{feed}"),
    )


def contract_cancellations(staged: DataFrame, cancel_feed: DataFrame, dates: RunDates) -> DataFrame:
    """Staged contracts with a cancellation date by priority: own, motor, pending, register.

    Each feed is left-joined on the exact policy number; repeated or
    conflicting feed rows multiply rows, as the feature definitions expect.
    ``active`` only honours the contract's own cancellation date.
    """
    d = F.lit(dates.as_of)
    out = staged
    for feed in K.CANCEL_FEEDS:
        f = feed_dates(cancel_feed, feed)
        out = out.join(f, out["cont_acct"] == f[f"__key_{feed}"], "left")
    own = F.col("canceled_dt")
    active = F.when(
        (F.col("end_dt") >= d) & (own.isNull() | (own > d)), F.col("active")
    ).otherwise(F.lit(0))
    return out.select(
        "customerid",
        "cont_id",
        "cont_acct",
        "prod_src_val",
        "sign_dt",
        "start_dt",
        "end_dt",
        "payment_value",
        "premium",
        "capital_value",
        active.alias("active"),
        F.coalesce(own, *[F.col(f"__dt_{feed}") for feed in K.CANCEL_FEEDS]).alias("canceled_dt"),
    )


def feed_key_counts(cancel_feed: DataFrame, key_fn=None) -> DataFrame:
    """Rows per (policy number, feed), one row per number with a count column per feed."""
    key = col("kod_cislo_zmluvy") if key_fn is None else key_fn(col("kod_cislo_zmluvy"))
    return (
        cancel_feed.select(key.alias("__key"), "feed_cd")
        .groupBy("__key")
        .pivot("feed_cd", list(K.CANCEL_FEEDS))
        .count()
    )


def feed_join_fanout(staged: DataFrame, cancel_feed: DataFrame) -> DataFrame:
    """Rows after each successive feed join and the keys that matched in it.

    Computed from per-key row and match counts, so the fanned-out rows are
    never built: after step k a staged row stands for the product of
    ``max(1, matches)`` over the first k feeds.
    """
    counts = feed_key_counts(cancel_feed)
    per_key = staged.groupBy("cont_acct").agg(F.count(F.lit(1)).alias("__rows"))
    j = per_key.join(counts, per_key["cont_acct"] == counts["__key"], "left")
    factors = [F.greatest(F.coalesce(F.col(f), F.lit(0)), F.lit(1)).cast("bigint") for f in K.CANCEL_FEEDS]
    aggs = [F.sum("__rows").alias("n_0"), F.lit(0).cast("bigint").alias("m_0")]
    running = F.col("__rows").cast("bigint")
    for i, (feed, factor) in enumerate(zip(K.CANCEL_FEEDS, factors), start=1):
        running = running * factor
        aggs.append(F.sum(running).alias(f"n_{i}"))
        aggs.append(sum_if(F.col("cont_acct").isNotNull() & (F.col(feed) > 0)).alias(f"m_{i}"))
    summary = j.agg(*aggs)
    names = ("staged",) + K.CANCEL_FEEDS
    steps = F.array(
        *[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("feed"),
                F.coalesce(F.col(f"n_{i}"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.col(f"m_{i}").cast("bigint").alias("matched_keys"),
            )
            for i, name in enumerate(names)
        ]
    )
    return summary.select(F.inline(steps))


def fill_rate(before: DataFrame, after: DataFrame, column: str = "canceled_dt") -> DataFrame:
    """Filled and NULL counts of ``column`` before and after an enrichment, in one pass."""
    tagged = before.select(F.lit(0).alias("side"), F.col(column).alias("v")).unionByName(
        after.select(F.lit(1).alias("side"), F.col(column).alias("v"))
    )
    s0, s1 = F.col("side") == 0, F.col("side") == 1
    filled = F.col("v").isNotNull()
    r = tagged.agg(
        sum_if(s0).cast("bigint").alias("rows_before"),
        sum_if(s0 & filled).cast("bigint").alias("filled_before"),
        sum_if(s0 & ~filled).cast("bigint").alias("null_before"),
        sum_if(s1).cast("bigint").alias("rows_after"),
        sum_if(s1 & filled).cast("bigint").alias("filled_after"),
        sum_if(s1 & ~filled).cast("bigint").alias("null_after"),
    )
    cols = [F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in r.columns]
    r = r.select(*cols)
    return r.select(
        "*",
        (F.col("rows_after") - F.col("rows_before")).alias("added_rows"),
        (F.col("filled_after") - F.col("filled_before")).alias("gain"),
    )


def normalization_impact(variant_a: DataFrame, variant_b: DataFrame) -> DataFrame:
    """Rows and filled cancellation dates of two join variants and the gain of the second."""
    r = fill_rate(variant_a, variant_b)
    return r.select(
        F.col("rows_before").alias("rows_a"),
        F.col("filled_before").alias("filled_a"),
        F.col("rows_after").alias("rows_b"),
        F.col("filled_after").alias("filled_b"),
        F.col("gain"),
    )


def newly_matched(after: DataFrame, before: DataFrame, key: str = "cont_acct") -> DataFrame:
    """Keys with a cancellation date after the feed joins but none before (an anti-join)."""
    filled_after = after.where(F.col("canceled_dt").isNotNull() & F.col(key).isNotNull()).select(key).distinct()
    filled_before = before.where(F.col("canceled_dt").isNotNull()).select(key)
    return filled_after.join(filled_before, key, "left_anti")


def key_format_profile(sources: dict[str, Column | str], frames: dict[str, DataFrame]) -> DataFrame:
    """Filled, dashed and clean (ten ASCII digits) key counts per source, one pass per source."""
    parts = []
    for name, df in frames.items():
        k = col(sources[name])
        parts.append(
            df.agg(
                F.count(k).alias("n_filled"),
                sum_if(F.instr(k, "-") > 0).cast("bigint").alias("n_dash"),
                sum_if(is_clean_key(k)).cast("bigint").alias("n_clean"),
            ).select(F.lit(name).alias("source"), "n_filled", "n_dash", "n_clean")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        F.col("n_filled").cast("bigint"),
        F.coalesce("n_dash", F.lit(0)).cast("bigint").alias("n_dash"),
        F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"),
    )


def distinct_keys_sample(df: DataFrame, column: str, n: int = 20) -> DataFrame:
    """The ``n`` smallest distinct non-NULL values in binary order, with their rank."""
    keys = df.select(column).where(F.col(column).isNotNull()).distinct()
    return top_k(keys, [F.col(column).asc()], n).select("rank", column)


# ---------------------------------------------------------------- claims


def parse_claim_dates(claim_feed: DataFrame) -> DataFrame:
    return claim_feed.select(
        *claim_feed.columns,
        parse_ymd("d_vzniku_pu").alias("occurred_dt"),
        parse_ymd("dat_hlasenia_pu").alias("reported_dt"),
        parse_ymd("d_revidacie").alias("reviewed_dt"),
    )


def recent_claims(claim_feed: DataFrame, dates: RunDates) -> DataFrame:
    """Claim rows that both occurred and were reviewed in (M(-1), D], with parsed dates."""
    lo, hi = dates.last_month, dates.as_of
    # The text bounds reach the scan; they drop no date that the parsed window keeps.
    texts = [F.col(c).between(f"{lo:%Y%m%d}", f"{hi:%Y%m%d}") for c in ("d_vzniku_pu", "d_revidacie")]
    parsed = parse_claim_dates(claim_feed.where(texts[0] & texts[1]))
    return parsed.where(in_window("occurred_dt", lo, hi) & in_window("reviewed_dt", lo, hi))


def claim_class(text: Column | str) -> Column:
    t = col(text)
    return (
        F.when(t.isin(*K.VEHICLE_CLAIMS), F.lit("vehicle"))
        .when(t.isin(*K.HOME_CLAIMS), F.lit("home"))
        .when(t.isin(*K.LIFE_CLAIMS), F.lit("life"))
        .otherwise(F.lit("other"))
    )


def claim_indicators(dates: RunDates) -> dict[str, Column]:
    """Per-claim indicators over the closed window [M(-1), D], as the policy fact carries them."""
    lo, hi = dates.last_month, dates.as_of
    reviewed = in_window("reviewed_dt", lo, hi, "closed")
    payout = F.col("plnenie")
    return {
        "reported": flag(in_window("reported_dt", lo, hi, "closed")),
        "occurred": flag(in_window("occurred_dt", lo, hi, "closed")),
        "reviewed": flag(reviewed),
        "payout": F.when(reviewed, F.coalesce(payout, F.lit(0).cast("decimal(18,2)"))).otherwise(
            F.lit(0).cast("decimal(18,2)")
        ),
        "denied": flag(reviewed & ((F.col("likvidny") == K.NOT_PAYABLE) | (payout == 0))),
        "vehicle_event": flag(F.col("typ_pu_popis").isin(*K.VEHICLE_CLAIMS)),
        "home_event": flag(F.col("typ_pu_popis").isin(*K.HOME_CLAIMS)),
        "life_event": flag(F.col("typ_pu_popis").isin(*K.LIFE_CLAIMS)),
    }


def claim_row_flags(recent: DataFrame, dates: RunDates) -> DataFrame:
    ind = claim_indicators(dates)
    return recent.select("cpz", *[e.alias(n) for n, e in ind.items()])


def claim_payout_pivot(claim_feed: DataFrame) -> DataFrame:
    """Total payout per policy number in one column per claim class (0 when none)."""
    cls = claim_class("typ_pu_popis")
    zero = F.lit(0).cast(MONEY_SUM)
    aggs = [
        F.coalesce(F.sum(F.when(cls == c, F.col("plnenie"))).cast(MONEY_SUM), zero).alias(f"payout_{c}")
        for c in ("vehicle", "home", "life", "other")
    ]
    return claim_feed.groupBy("cpz").agg(*aggs)


def payout_quantiles(claim_feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive payouts per claim class.

    ``percentile_approx`` keeps a mergeable sketch per class and task, so a
    class holding most rows costs no more than the others.
    """
    paid = claim_feed.where(F.col("plnenie") > 0).select(
        claim_class("typ_pu_popis").alias("claim_class"), F.col("plnenie").cast("double").alias("v")
    )
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return paid.groupBy("claim_class").agg(F.count(F.lit(1)).alias("n_paid"), q.alias("q")).select(
        "claim_class",
        F.col("n_paid").cast("bigint"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def top_claim_policies(claim_feed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` policy numbers with most claim rows, with their share of all rows.

    The total row count is a one-row aggregate broadcast to the ``n`` result
    rows, so nothing is counted on the driver.
    """
    counts = claim_feed.where(F.col("cpz").isNotNull()).groupBy("cpz").agg(F.count(F.lit(1)).alias("n_rows"))
    top = top_k(counts, [F.col("n_rows").desc(), F.col("cpz").asc()], n)
    total = claim_feed.agg(F.count(F.lit(1)).alias("__total"))
    return top.crossJoin(F.broadcast(total)).select(
        "rank",
        "cpz",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows").cast("double") / F.col("__total").cast("double")).alias("share"),
    )


def late_arrivals(claim_feed: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Per report month: rows, rows delivered at or after report date + 31 days, and their share."""
    rep = parse_ymd("dat_hlasenia_pu")
    rows = claim_feed.select(rep.alias("reported_dt"), "load_ts").where(F.col("reported_dt").isNotNull())
    deadline = F.date_add("reported_dt", late_after_days).cast("timestamp_ntz")
    g = rows.groupBy(month_key("reported_dt").alias("report_month")).agg(
        F.count(F.lit(1)).alias("n_rows"), sum_if(F.col("load_ts") >= deadline).alias("n_late")
    )
    return g.select(
        "report_month",
        F.col("n_rows").cast("bigint"),
        F.col("n_late").cast("bigint"),
        (F.col("n_late") / F.col("n_rows")).cast("double").alias("late_share"),
    )


# ---------------------------------------------------------------- quarantine


def bad_date_columns(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """Comma-joined names of the columns holding impossible date text, NULL when none."""
    listed = F.concat_ws(",", *[F.when(is_bad_ymd(c), F.lit(c)) for c in columns])
    return F.when(listed != "", listed)


def quarantine_rows(claim_feed: DataFrame, cancel_feed: DataFrame) -> DataFrame:
    """Feed rows with at least one impossible date text, tagged by feed and bad columns."""
    claims = claim_feed.select(
        F.lit("claims").alias("feed"),
        F.col("cpz").alias("key_text"),
        bad_date_columns(claim_feed, CLAIM_DATES).alias("bad_columns"),
        "load_ts",
    )
    cancels = cancel_feed.select(
        F.lit("cancel").alias("feed"),
        F.col("kod_cislo_zmluvy").alias("key_text"),
        bad_date_columns(cancel_feed, ("d_storna",)).alias("bad_columns"),
        "load_ts",
    )
    return claims.unionByName(cancels).where(F.col("bad_columns").isNotNull())


def clean_claims(claim_feed: DataFrame) -> DataFrame:
    """Claim rows without impossible date text, all columns kept plus parsed dates."""
    return parse_claim_dates(claim_feed).where(bad_date_columns(claim_feed, CLAIM_DATES).isNull())


def clean_cancels(cancel_feed: DataFrame) -> DataFrame:
    return cancel_feed.select(*cancel_feed.columns, parse_ymd("d_storna").alias("canceled_dt")).where(
        bad_date_columns(cancel_feed, ("d_storna",)).isNull()
    )


def split_feeds(claim_feed: DataFrame, cancel_feed: DataFrame, path: str) -> DataFrame:
    """Write quarantined rows and clean rows of both feeds apart, under ``path``.

    ``quarantine`` holds the rows with impossible date text (tagged by feed
    and bad columns); ``claims_clean`` and ``cancel_clean`` hold the other
    rows with every column plus the parsed dates.  Returns the stored
    quarantine table.
    """
    spark = claim_feed.sparkSession
    quarantine_rows(claim_feed, cancel_feed).write.mode("overwrite").parquet(f"{path}/quarantine")
    clean_claims(claim_feed).write.mode("overwrite").parquet(f"{path}/claims_clean")
    clean_cancels(cancel_feed).write.mode("overwrite").parquet(f"{path}/cancel_clean")
    return spark.read.parquet(f"{path}/quarantine")

"""Each job that reads the policy, card and code detail tables, as ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.config import RunDates
from vantage.functions.columns import flag
from vantage.plans.insurance import details as Dt
from vantage.plans.insurance import facts, monthly, roles
from vantage.sources.catalog import load_sources
from vantage.sources.details import DetailTables

DATES = RunDates()


def travel_details(spark: SparkSession, root: str) -> DataFrame:
    return Dt.travel_details(DetailTables(spark, root).feeds().travel)


def insured_person_counts(spark: SparkSession, root: str) -> DataFrame:
    return Dt.insured_person_counts(DetailTables(spark, root).feeds().travellers, DATES)


def home_details(spark: SparkSession, root: str) -> DataFrame:
    return Dt.home_details(DetailTables(spark, root).feeds().homes)


def home_areas(spark: SparkSession, root: str) -> DataFrame:
    return Dt.home_areas(DetailTables(spark, root).feeds().areas)


def home_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    feeds = DetailTables(spark, root).feeds()
    return Dt.home_region_lookup(feeds.homes, feeds.postcodes, feeds.regions)


def recent_reminders(spark: SparkSession, root: str) -> DataFrame:
    return Dt.recent_reminders(DetailTables(spark, root).feeds().reminders, DATES)


def card_services(spark: SparkSession, root: str) -> DataFrame:
    tables, products = DetailTables(spark, root), load_sources(spark, root).prod_category
    return Dt.card_services(tables.card_services(), products, tables.product_names(), tables.product_parents(), DATES)


def card_cover_facts(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    staged = monthly.staged_once(src, DATES)
    cards = DetailTables(spark, root).cards()
    return facts.card_cover_facts(cards, card_services(spark, root), src.prod_category, staged, DATES)


def life_assured_direct(spark: SparkSession, root: str) -> DataFrame:
    return Dt.life_assured_direct(DetailTables(spark, root).life_persons())


def company_paid_direct(spark: SparkSession, root: str) -> DataFrame:
    return Dt.company_paid_direct(DetailTables(spark, root).life_persons())


def life_person_links(spark: SparkSession, root: str) -> DataFrame:
    """Customers named as life assured, found by birth number, and whether a company pays their policy."""
    persons = DetailTables(spark, root).life_persons()
    return Dt.life_person_links(persons, roles.person_customer_map(load_sources(spark, root), DATES))


def insurance_features_with_details(spark: SparkSession, root: str) -> DataFrame:
    """The monthly job with every detail feed supplied."""
    tables = DetailTables(spark, root)
    services = card_services(spark, root)
    return monthly.insurance_features(
        load_sources(spark, root), DATES, feeds_=tables.feeds(), cards=tables.cards(), services=services
    )


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Level, fill and customers of every stored feature by month, beside those of the month before."""
    return drift(spark.read.parquet(f"{root.rstrip('/')}/feature_history.parquet"))


def drift(history: DataFrame) -> DataFrame:
    """One row per month and feature column of ``history(month_id, customerid, ...)``.

    A month is compared with the calendar month before it; without one the
    comparing columns are NULL.  Repeated rows count, repeated customers do not.
    Equal values are counted first.  The 99th percentile then is the first value
    whose running count is large enough, so no task holds a month's values.
    """
    names = [c for c in history.columns if c.lower() not in ("month_id", "customerid")]
    before = lambda month: F.when(month % 100 == 1, month - 89).otherwise(month - 1)

    order = Window.partitionBy("customerid").orderBy("month_id")
    stayed = F.lag("month_id").over(order) == before(F.col("month_id"))
    seen = history.select("month_id", "customerid").distinct().withColumn("stayed", flag(stayed))
    customers = seen.groupBy("month_id").agg(F.count("*").alias("n"), F.sum("stayed").alias("n_stayed"))
    months = history.groupBy("month_id").agg(F.count("*").alias("n_rows")).join(customers, "month_id")

    cells = F.array(*(F.struct(F.lit(c.lower()).alias("feature"), F.col(c).cast("double").alias("value")) for c in names))
    values = history.select("month_id", F.inline(cells)).groupBy("month_id", "feature", "value").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy("month_id", "feature").orderBy("value")
    values = values.withColumn("so_far", F.sum("n").over(upwards)).join(months.select("month_id", "n_rows"), "month_id")
    features = values.groupBy("month_id", "feature").agg(
        F.sum(F.when(F.col("value") != 0, F.col("n")).otherwise(0)).alias("n_nonzero"),
        F.sum(F.col("value") * F.col("n")).alias("total"),
        F.min(F.when(F.col("so_far") * 100 >= F.col("n_rows") * 99, F.col("value"))).alias("p99"),
    )
    rows = features.join(months, "month_id").withColumn("mean_value", F.col("total") / F.col("n_rows"))
    earlier = rows.select(
        F.col("month_id").alias("prev_id"), "feature", F.col("mean_value").alias("prev_mean"), F.col("n").alias("n_old")
    )
    both = rows.withColumn("prev_id", before(F.col("month_id"))).join(earlier, ["prev_id", "feature"], "left")
    return both.select(
        "month_id",
        "feature",
        "n_rows",
        (F.col("n_nonzero") / F.col("n_rows")).alias("share_nonzero"),
        "mean_value",
        "p99",
        "prev_mean",
        F.when(F.col("n_old").isNotNull(), rows["n"] - F.col("n_stayed")).alias("n_joined"),
        (F.col("n_old") - F.col("n_stayed")).alias("n_left"),
    )

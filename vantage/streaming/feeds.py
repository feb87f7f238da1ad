"""Incremental ingestion of the claim and cancellation feeds with Structured Streaming.

Every job reads its feed with a file stream source and handles each
micro-batch in ``foreachBatch``.  Writes are keyed by the batch id (or by
hash bucket of the merge key) and use dynamic partition overwrite, so when a
query restarts from its checkpoint and replays a batch, the replay replaces
what the interrupted attempt wrote: nothing is lost and nothing is counted
twice.  Results are read back from the stored tables, and every merge is
associative and commutative, so they do not depend on batch order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage.functions.columns import month_key, parse_ymd
from vantage.sources.keyed import KeyedTable
from vantage.sources.schemas import SCHEMAS
from vantage.sources.sinks import has_table, materialize, read_stored, write_partitions

MONEY_SUM = "decimal(28,2)"


def stream_source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a parquet table stored as one file or as a folder of files.

    The last character of the path is written as a one-letter glob class so
    that a single file and a folder are both accepted.
    """
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its stored tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_available(stream: DataFrame, handler, paths: StreamPaths) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()  # raises what stopped the stream


# ---------------------------------------------------------------- claims per policy and report month


def claim_deadline(reported_dt) -> F.Column:
    """Midnight that starts the 31st day after the end of the report month: the on-time limit."""
    return F.date_add(F.last_day(reported_dt), 31).cast("timestamp_ntz")


def claims_monthly_batch(paths: StreamPaths):
    """foreachBatch handler: per-batch partial counts of on-time rows and the too-late rows apart."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("*", parse_ymd("dat_hlasenia_pu").alias("reported_dt")).where(F.col("reported_dt").isNotNull())
        on_time = F.col("load_ts") < claim_deadline(F.col("reported_dt"))
        partial = (
            rows.where(on_time)
            .groupBy("cpz", month_key("reported_dt").alias("report_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("plnenie").alias("sum_payout"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        late = rows.where(~on_time).drop("reported_dt").withColumn("batch_id", F.lit(batch_id))
        write_partitions(partial, paths.table("partials"), "batch_id")
        write_partitions(late, paths.table("too_late"), "batch_id")

    return handle


def claims_stream_monthly(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> DataFrame:
    """Count and payout of on-time claim rows per (policy number, report month).

    A row is on time when it arrives before midnight of the 31st day after
    its report month ends; later rows go to the ``too_late`` table.  Rows
    whose report date does not parse are dropped.  The result merges the
    stored per-batch partials with one grouped sum.
    """
    run_available(source, claims_monthly_batch(paths), paths)
    return claims_monthly_result(spark, paths)


def claims_monthly_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = f"cpz string, report_month int, n_rows bigint, sum_payout {MONEY_SUM}, batch_id bigint"
    partials = read_stored(spark, paths.table("partials"), schema)
    return partials.groupBy("cpz", "report_month").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("sum_payout"), F.lit(0)).cast(MONEY_SUM).alias("sum_payout"),
    )


def too_late_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["claim_feed"].fields)
    return read_stored(spark, paths.table("too_late"), f"{schema}, batch_id bigint").drop("batch_id")


# ---------------------------------------------------------------- exact repeats


def _row_key(columns: list[str]) -> F.Column:
    """A 64-bit hash of every column (NULL-aware), used to co-locate equal rows."""
    return F.xxhash64(*[F.col(c) for c in columns])


def dedup_batch(spark: SparkSession, columns: list[str], paths: StreamPaths):
    """foreachBatch handler: keep rows not seen in this batch before and not stored by earlier batches."""
    store = paths.table("distinct_rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*columns).dropDuplicates(columns).withColumn("__h", _row_key(columns))
        if has_table(spark, store):
            seen = spark.read.parquet(store).where(F.col("batch_id") != batch_id)
            seen = seen.select(*columns, _row_key(columns).alias("__h"))
            # eqNullSafe on every column: NULL equals NULL, text compares exactly.
            cond = [fresh["__h"] == seen["__h"]] + [fresh[c].eqNullSafe(seen[c]) for c in columns]
            fresh = fresh.join(seen, cond, "left_anti")
        out = materialize(fresh.drop("__h").withColumn("batch_id", F.lit(batch_id)))
        write_partitions(out, store, "batch_id")

    return handle


def claims_stream_dedup(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> DataFrame:
    """Each distinct claim row exactly once, as the stream has delivered them.

    A batch's rows are compared with the rows stored by other batches through
    a hash-partitioned anti-join; the stream keeps no per-row state in memory.
    """
    columns = source.columns
    run_available(source, dedup_batch(spark, columns, paths), paths)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields)
    return read_stored(spark, paths.table("distinct_rows"), f"{schema}, batch_id bigint").select(*columns)


# ---------------------------------------------------------------- latest cancellation per policy and feed


def _winner(df: DataFrame) -> DataFrame:
    """Per (policy number, feed): greatest load_ts, then the later cancellation date."""
    best = F.max(F.struct("last_load_ts", "canceled_dt"))
    return df.groupBy("kod_cislo_zmluvy", "feed_cd").agg(best.alias("w")).select(
        "kod_cislo_zmluvy", "feed_cd", F.col("w.canceled_dt").alias("canceled_dt"), F.col("w.last_load_ts").alias("last_load_ts")
    )


def latest_cancellations(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> KeyedTable:
    """The stored table of the latest cancellation per (policy number, feed)."""
    stamp = source.schema["load_ts"].dataType.simpleString()
    schema = f"kod_cislo_zmluvy string, feed_cd string, canceled_dt date, last_load_ts {stamp}"
    return KeyedTable(spark, paths.table("latest"), schema, ("kod_cislo_zmluvy", "feed_cd"), _winner)


def upsert_batch(table: KeyedTable):
    """foreachBatch handler: merge the batch's rows with a real date into ``table``; a replay changes nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "kod_cislo_zmluvy", "feed_cd", parse_ymd("d_storna").alias("canceled_dt"), F.col("load_ts").alias("last_load_ts")
        ).where(F.col("canceled_dt").isNotNull())
        table.merge(rows)

    return handle


def cancel_stream_upsert(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> DataFrame:
    """Latest delivered cancellation date per (policy number, feed), kept up to date in a keyed table.

    Rows whose date text is not a real ``yyyyMMdd`` date are ignored.  The
    greatest ``load_ts`` wins and equal ``load_ts`` go to the later date, a
    merge that is associative and commutative, so replays and batch order do
    not change the table.
    """
    table = latest_cancellations(spark, source, paths)
    run_available(source, upsert_batch(table), paths)
    return table.read()

"""Stored outputs: materialised stages and month- or date-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vantage.config import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Store a stage that several consumers share and cut its lineage.

    A reliable checkpoint writes the rows to the shared checkpoint folder of
    the cluster (``spark.checkpoint.dir``), so consumers read it back instead
    of recomputing it, and a lost executor does not force the stage to be
    rebuilt from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitions(df: DataFrame, path: str, partition_col: str | list[str]) -> None:
    """Replace only the partitions present in ``df``, atomically at job commit.

    Dynamic partition overwrite stages the new files and swaps each touched
    partition when the job commits, so a failed or stopped run leaves the
    previous partition intact and a rerun never doubles rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, partition_col: str, value: object) -> None:
    """Make ``df``, which holds rows of one partition only, that partition's whole content.

    A run without rows leaves the partition empty instead of keeping old rows.
    """
    df = materialize(df)
    if df.isEmpty():
        df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    else:
        write_partitions(df, path, partition_col)


def has_table(spark, path: str) -> bool:
    """True when ``path`` holds a parquet table; a missing or still empty folder is none.

    Any other error is raised, so a table that cannot be read is never taken
    for one that does not exist.
    """
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_stored(spark, path: str, schema: str) -> DataFrame:
    """The rows stored under ``path``, none if nothing has been stored yet."""
    return spark.read.schema(schema).parquet(path) if has_table(spark, path) else spark.createDataFrame([], schema)

"""Binding raw tables by name, each under its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage.sources.schemas import RAW_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"table {name!r}: stored columns {_shape(stored)} differ from declared {_shape(declared)}"
        )


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``check`` the stored schema (parquet footer only, no data scan) is
    compared first, so a drifted table fails loudly instead of being cast.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Sources:
    """Lazily bound raw tables of one data root.

    ``src.cont`` or ``src["cont"]`` returns the DataFrame; each table is read
    (and schema-checked) at most once per ``Sources`` object.
    """

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load_sources(spark: SparkSession, root: str, check: bool = True) -> Sources:
    return Sources(spark, root, check)


def raw_source_load(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows and rows whose first column is NULL.

    Each table is read under its declared schema (mismatch fails the job).
    One aggregate per table: the distinct count collapses rows equal in every
    column (NULL equal to NULL) through a grouped count, so it is a single
    shuffle on the full row rather than a driver-side comparison.
    """
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, root, name)
        first = df.columns[0]
        counts = df.groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("n"),
        )
        parts.append(
            counts.agg(
                F.sum("n").cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
                F.sum(F.when(F.col(first).isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null_first"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows", "n_null_first")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        F.col("n_distinct_rows"),
        F.coalesce("n_null_first", F.lit(0).cast("bigint")).alias("n_null_first"),
    )

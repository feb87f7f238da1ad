"""Stored tables with one row per key, which merges keep up to date."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.sources.sinks import materialize, read_stored, write_partitions

#: Hash ranges of the keys.  A merge rewrites only those that it has rows for.
RANGES = 64


@dataclass(frozen=True)
class KeyedTable:
    """The rows that ``best`` keeps of all that were merged into ``path``, one per key.

    ``best`` must give the same rows however they are grouped and repeated, so
    that a replayed merge changes nothing.  Each hash range of the keys has two
    places.  A merge writes to the places not in use, and one small file, the
    new version, then makes them current at once.  After a stop in mid-merge
    readers therefore still find the version before it, and the table never
    takes more than twice its size.  Only one merge may run at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    best: Callable[[DataFrame], DataFrame]

    def _current(self) -> tuple[int, list[int | None]]:
        """The latest version's number and the place in use of each range, None where it has no rows."""
        versions = read_stored(self.spark, f"{self.path}/versions", "version bigint, places array<int>")
        latest = versions.orderBy(F.col("version").desc()).limit(1).collect()
        return (latest[0].version, latest[0].places) if latest else (0, [None] * RANGES)

    def _rows(self, places: list[int | None], ranges: Iterable[int]) -> DataFrame:
        used = [f"{self.path}/rows/place={places[r]}/range={r}" for r in ranges if places[r] is not None]
        return self.spark.read.schema(self.schema).parquet(*used) if used else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current version."""
        return self._rows(self._current()[1], range(RANGES))

    def merge(self, rows: DataFrame) -> None:
        """Add new keys and update those that ``rows`` has something better for."""
        key_range = F.pmod(F.xxhash64(*self.keys), F.lit(RANGES)).cast("int")
        new = materialize(self.best(rows))
        touched = sorted(r[0] for r in new.select(key_range).distinct().collect())
        if not touched:
            return
        version, places = self._current()
        merged = self.best(self._rows(places, touched).unionByName(new))
        for r in touched:
            places[r] = 1 if places[r] == 0 else 0
        place = F.element_at(F.array(*map(F.lit, places)), F.col("range") + 1)
        stored = merged.withColumn("range", key_range).withColumn("place", place)
        write_partitions(stored, f"{self.path}/rows", ["place", "range"])
        current = self.spark.createDataFrame([(version + 1, places)], "version bigint, places array<int>")
        current.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

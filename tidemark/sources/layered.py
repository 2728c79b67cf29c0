"""Keyed tables that are kept current by writing only the rows that change.

A whole version (the *base*) is followed by *change sets*: versions that hold
just the rows a batch created or replaced, each with the row it replaced.
Readers see the newest row of each key.  Both kinds share one numbering, so
the state at any version is the last base up to it and the change sets since.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.joins import join_dimension_keys
from tidemark.operators.upsert import CHANGE_TYPE, INSERT, REPLACED, latest_per_key
from tidemark.sources.tables import VersionedTable


@dataclass(frozen=True)
class LayeredTable(VersionedTable):
    """A versioned table of one row per ``key`` with change sets under ``changes_root``."""

    key: str = ""
    changes_root: str = ""

    @property
    def change_sets(self) -> VersionedTable:
        before = T.StructField(REPLACED, T.StructType(self.schema.fields))
        return VersionedTable(self.changes_root, T.StructType([*self.schema.fields, T.StructField(CHANGE_TYPE, T.StringType()), before]))

    def layers(self, spark: SparkSession, version: int | None = None) -> tuple[int | None, list[int]]:
        """The base that a version (the current one by default) rests on, and the change sets after it."""
        bases, sets = super().versions(spark), self.change_sets.versions(spark)
        if version is not None:
            bases, sets = ([v for v in x if v <= version] for x in (bases, sets))
        return (bases[-1], [v for v in sets if v > bases[-1]]) if bases else (None, [])

    def versions(self, spark: SparkSession) -> list[int]:
        return sorted({*super().versions(spark), *self.change_sets.versions(spark)})

    def next_version(self, spark: SparkSession) -> int:
        return max(super().next_version(spark), self.change_sets.next_version(spark))

    def paths(self, spark: SparkSession, version: int) -> list[str]:
        base, sets = self.layers(spark, version)
        return [self.version_path(base), *map(self.change_sets.version_path, sets)]

    def superseded(self, spark: SparkSession) -> list[int]:
        base, _ = self.layers(spark)
        return [v for v in super().versions(spark) if v != base]

    def _read_sets(self, spark: SparkSession, sets: list[int]) -> DataFrame:
        return spark.read.schema(self.change_sets.schema).parquet(*map(self.change_sets.version_path, sets))

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The rows of the current (or an earlier) version, or None if there is none.

        Rows of the base are dropped by the keys of the change sets, which are
        broadcast if there are few enough, so that the base isn't shuffled.
        """
        base, sets = self.layers(spark, version)
        if base is None:
            return None
        rows = super().read(spark, base)
        if not sets:
            return rows
        newest = latest_per_key(self._read_sets(spark, sets).select(*self.schema.names), self.key)
        return join_dimension_keys(rows, newest, self.key, "left_anti").unionByName(newest)

    def count(self, spark: SparkSession, version: int | None = None) -> tuple[int, int]:
        """Rows of a version, and rows that its change sets hold; reads no more than one column of the latter."""
        base, sets = self.layers(spark, version)
        if base is None:
            return 0, 0
        held = super().read(spark, base).count()
        if not sets:
            return held, 0
        changed, new = self._read_sets(spark, sets).agg(F.count("*"), F.count_if(F.col(CHANGE_TYPE) == INSERT)).first()
        return held + new, changed

    def changes(self, spark: SparkSession, version: int) -> DataFrame:
        """What a version changed: its rows, ``change_type`` and the row replaced.

        The version that created the table inserted all its rows.  One that
        only rewrote the same rows, as compaction does, changed none.
        """
        if version in self.change_sets.versions(spark):
            return self.change_sets.read(spark, version)
        rows = super().read(spark, version)
        before = self.change_sets.schema[REPLACED].dataType
        created = rows.select("*", F.lit(INSERT).alias(CHANGE_TYPE), F.lit(None).cast(before).alias(REPLACED))
        return created if version == self.versions(spark)[0] else created.limit(0)

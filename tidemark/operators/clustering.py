"""Storing a table so that filters on either of two columns read few of its files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import enforce_constraints
from tidemark.operators.upkeep import TARGET_FILE_BYTES, data_files
from tidemark.sources.tables import VersionedTable
from tidemark.spec import Constraint

SAMPLE_ROWS = 100_000
LEAST_FILES = 64


def _bands(df: DataFrame, rows: int, value: Column, key: str, bands: int) -> Column:
    """Number of the band that a row's ``value`` falls into, of ``bands`` with about equally many rows.

    Rows with one value are ordered by a hash of their key, so a frequent value
    fills several bands.  The borders come from a sample of about
    ``SAMPLE_ROWS`` rows at most; they only affect how even the bands are.
    """
    tie = F.xxhash64(F.lit(1), key)
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = df if share == 1 else df.filter(F.xxhash64(key) < int(share * 2**64) - 2**63)
    seen = sorted(sample.select(value, tie).collect(), key=lambda r: (r[0] is not None, r[0], r[1]))
    kind = df.select(value).schema[0].dataType
    borders = [seen[len(seen) * i // bands] for i in range(1, bands)] if seen else []
    own = F.struct(value.alias("value"), tie.alias("tie"))
    return sum((F.when(own >= F.struct(F.lit(v).cast(kind).alias("value"), F.lit(t).alias("tie")), 1).otherwise(0) for v, t in borders), F.lit(0))


def cluster(spark: SparkSession, table: VersionedTable, first: Column, second: Column, key: str,
            target_file_bytes: int = TARGET_FILE_BYTES, constraints: Sequence[Constraint] = ()) -> int:
    """Rewrites the current version clustered by two columns alike; returns the new version.

    Rows are cut into bands by ``first`` and each band into files by ``second``
    (a number), as many as there are bands.  Every other band runs backwards, so
    a file on the border of two bands holds neighbouring values of ``second``
    too.  Readers switch once the new version is complete.
    """
    current = table.current_version(spark)
    if current is None:
        raise ValueError(f"no complete version under {table.root}")
    rows = table.read(spark, current)
    size = data_files(spark, *table.paths(spark, current)).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    files = max(LEAST_FILES, math.ceil(size / target_file_bytes))
    banded = rows.withColumn("_band", _bands(rows, rows.count(), first, key, math.isqrt(files)))
    along = F.when(F.col("_band") % 2 == 0, second).otherwise(-second)
    placed = banded.withColumn("_along", along).repartitionByRange(files, "_band", "_along", F.xxhash64(key)).sortWithinPartitions("_band", "_along")
    version = table.next_version(spark)
    table.write(enforce_constraints(placed.drop("_band", "_along"), constraints), version)
    return version

"""Table upkeep: compaction, stale-file listing, and row-set checksums.

Compaction writes a new version of a versioned table, so readers switch only
once it is complete and the old files stay for the stale-file listing.  The
listing is a Spark job over the file system (``binaryFile`` with only its
metadata columns), so a table with millions of files is listed in parallel.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.quality import enforce_constraints
from tidemark.sources.tables import VersionedTable, delete_file, written_this_run
from tidemark.spec import Constraint

DEFAULT_RETENTION_HOURS = 7 * 24
TARGET_FILE_BYTES = 128 * 1024 * 1024


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Visible files under ``paths`` (hidden ``_``/``.`` files excluded): path, length, mtime."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
        .select(F.col("path"), F.col("length"), F.col("modificationTime"))
    )


def row_checksum(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint of a row multiset: count and two hash sums.

    One pass with partial aggregation; equal multisets give equal results,
    and different ones collide with negligible probability.
    """
    cols = [c for name in df.columns for c in (F.col(name).isNull(), F.col(name))]  # hashes alone skip NULLs
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


@dataclass(frozen=True)
class Compaction:
    rows_before: int
    rows_after: int
    files_before: int
    files_after: int
    same_rows: bool
    version: int


def compact(spark: SparkSession, table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES,
            constraints: Sequence[Constraint] = ()) -> Compaction:
    """Rewrites the current version as few files of about ``target_file_bytes``.

    Rows are unchanged; the check compares row checksums of both versions.
    The write fails if a row breaks one of the table's ``constraints``.
    """
    current = table.current_version(spark)
    if current is None:
        raise ValueError(f"no complete version under {table.root}")
    files = data_files(spark, *table.paths(spark, current)).agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    files_before, total_bytes = int(files[0]), int(files[1])
    n = max(1, min(files_before or 1, math.ceil(total_bytes / target_file_bytes)))
    before = table.read(spark, current)
    version = table.next_version(spark)
    table.write(enforce_constraints(before.repartition(n), constraints), version)
    after = table.read(spark, version)
    files_after = data_files(spark, table.version_path(version)).count()
    c0, c1 = row_checksum(before).first(), row_checksum(after).first()
    return Compaction(int(c0["rows"]), int(c1["rows"]), files_before, int(files_after), tuple(c0) == tuple(c1), version)


def stale_files(
    spark: SparkSession,
    table: VersionedTable,
    retention_hours: float = DEFAULT_RETENTION_HOURS,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Data files the current version does not use, older than the retention.

    Only complete versions that the current one does without are candidates,
    so a file of the current version, of an unfinished write, or a marker or
    checkpoint file is never listed.  Returns ``(path, length)``.
    """
    old = table.superseded(spark)
    if not old:
        return spark.createDataFrame([], "path string, length bigint")
    now = now or dt.datetime.now(dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=retention_hours)
    version_of = F.regexp_extract(F.col("path"), r"/v(\d{8})/", 1)
    files = data_files(spark, table.root).filter(version_of.isin(*[f"{v:08d}" for v in old]))
    cutoff_col = F.lit(cutoff.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast(T.TimestampType())
    return files.filter(F.col("modificationTime") < cutoff_col).select("path", F.col("length").cast("bigint"))


def delete_stale_files(spark: SparkSession, listed: DataFrame) -> int:
    """Deletes listed stale files that this process itself wrote.

    Only files inside version directories written by this process (see
    :func:`~tidemark.sources.tables.written_this_run`) are removed; any other
    listed file is left for the operator's storage tooling.  Returns the
    number of files deleted.  The listing is bounded by what one process
    wrote, so it is walked on the driver.
    """
    allowed = written_this_run()
    removed = 0
    for row in listed.select("path").toLocalIterator():
        path = row["path"]
        if any(path.startswith(a) for a in allowed) and delete_file(spark, path):
            removed += 1
    return removed

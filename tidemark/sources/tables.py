"""Tables on a Hadoop-compatible file system.

Published tables (ledger, Gold) are *versioned directories*: every write goes
to a new ``v<number>`` directory under the table root, and readers take the
highest version that carries Spark's ``_SUCCESS`` marker.  A write that dies
half-way leaves an incomplete directory nobody reads, the previous version
stays current, and a reader never sees a half-written table.  This assumes
one writer per table, which the refresh jobs guarantee by running one at a
time.  Append-only tables (raw log, quarantine, write history) are plain
Parquet directories; :class:`AppendedTable` can also be rewritten as a whole.

File-system calls go through Hadoop's ``FileSystem`` on the driver; they only
list directories and test markers, never read data.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_DIR = re.compile(r"^v(\d{8})$")
SUCCESS_MARKER = "_SUCCESS"

# Partitions that a task of a rewrite writes side by side.  A scan packs at most
# 32 files into a task by default, and each file lies in one partition.
OPEN_PARTITIONS = 32

# Version directories this process wrote, fully qualified.  Deletion is
# limited to these, so no path from an argument, a setting or the data can
# be removed.
_WRITTEN_THIS_RUN: set[str] = set()


def written_this_run() -> frozenset[str]:
    return frozenset(_WRITTEN_THIS_RUN)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the entries directly under ``path`` and whether each is a directory."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def delete_file(spark: SparkSession, path: str) -> bool:
    """Deletes one file (never a directory)."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return bool(fs.delete(p, False))
    return False


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as the file system writes it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


@contextmanager
def unsorted_partitions(spark: SparkSession):
    """Lets partitioned writes keep several files open instead of sorting each task's rows by partition first.

    The sort would hold all rows of a task in memory, or spill them.  Only
    rows of partitions beyond ``OPEN_PARTITIONS`` are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


@dataclass(frozen=True)
class VersionedTable:
    """A table whose every write is a new, immutable version directory."""

    root: str
    schema: T.StructType | None = None

    def version_path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/v{version:08d}"

    def versions(self, spark: SparkSession) -> list[int]:
        """Complete versions, oldest first."""
        done = []
        for name, is_dir in list_children(spark, self.root):
            m = VERSION_DIR.match(name)
            if is_dir and m and path_exists(spark, f"{self.version_path(int(m.group(1)))}/{SUCCESS_MARKER}"):
                done.append(int(m.group(1)))
        return sorted(done)

    def current_version(self, spark: SparkSession) -> int | None:
        v = self.versions(spark)
        return v[-1] if v else None

    def next_version(self, spark: SparkSession) -> int:
        """One above every version directory present, complete or not."""
        seen = [int(m.group(1)) for n, d in list_children(spark, self.root) if d and (m := VERSION_DIR.match(n))]
        return max(seen) + 1 if seen else 0

    def current_path(self, spark: SparkSession) -> str | None:
        v = self.current_version(spark)
        return None if v is None else self.version_path(v)

    def paths(self, spark: SparkSession, version: int) -> list[str]:
        """Directories that hold the rows of a version."""
        return [self.version_path(version)]

    def superseded(self, spark: SparkSession) -> list[int]:
        """Complete versions that the current one does without."""
        return self.versions(spark)[:-1]

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The current (or a given) version, or None if there is none."""
        v = self.current_version(spark) if version is None else version
        if v is None:
            return None
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(v))

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> str:
        """Writes a new version; it becomes current once its job commits."""
        path = self.version_path(version)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        _WRITTEN_THIS_RUN.add(qualify(df.sparkSession, path).rstrip("/") + "/")
        return path


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table that can also be rewritten as a whole.

    Rows are appended under ``root``.  A rewrite goes to a version directory
    beside it, and once it is complete it stands for everything before it;
    rows that come later are appended to a folder of that version.  Readers
    therefore see either all old or all rewritten rows.  Nothing may be
    appended while a rewrite runs.
    """

    root: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    @property
    def rewrites(self) -> VersionedTable:
        return VersionedTable(f"{self.root}_rewritten", self.schema)

    def append_path(self, spark: SparkSession) -> str:
        """Where rows are appended now, and were since the last rewrite."""
        version = self.rewrites.current_version(spark)
        return self.root if version is None else f"{self.root}_since/v{version:08d}"

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows, or None if nothing was ever written; columns that older files lack are NULL."""
        parts = [self.rewrites.read(spark), read_appended(spark, self.append_path(spark), self.schema)]
        parts = [p.select(*self.schema.names) for p in parts if p is not None]
        return reduce(DataFrame.union, parts) if parts else None

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*self.partition_by).parquet(self.append_path(df.sparkSession))

    def rewrite(self, df: DataFrame) -> None:
        """Replaces all rows by ``df``, which may be computed from them."""
        with unsorted_partitions(df.sparkSession):
            self.rewrites.write(df, self.rewrites.next_version(df.sparkSession), list(self.partition_by))


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """An append-only Parquet table, or None if nothing was ever written."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)

"""Batch jobs of the pipeline: raw-log ingest, ledger run, Gold publish.

Each job reads its inputs from a :class:`~tidemark.plans.layout.Lakehouse`
and writes new files only: Gold as new versions, the ledger as change sets and
now and then whole, the raw log, quarantine and history by appending.  Every job can be rerun after a failure
at any point and converges to the same tables:

* the raw log and quarantine append only records ``(partition, offset)``
  they do not hold yet;
* a ledger version, whole or a change set, is there completely or not at all,
  and merging the same changes again finds nothing newer;
* Gold is rebuilt from the current ledger.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.ledger import TRANSACTIONS
from tidemark.operators.changes import conform, raw_log
from tidemark.operators.joins import BROADCAST_MAX_KEYS
from tidemark.operators.quality import (
    enforce_constraints,
    rejected_changes,
    tag_rejections,
    valid_changes,
)
from tidemark.operators.summary import SUMMARY_COLUMNS, daily_summary
from tidemark.operators.upsert import CHANGE_TYPE, INSERT, changed_rows, latest_per_key
from tidemark.plans.layout import (
    ERASED,
    GOLD_SOURCE_SCHEMA,
    HISTORY_SCHEMA,
    Lakehouse,
)
from tidemark.sources.broker import distinct_records
from tidemark.sources.tables import read_appended
from tidemark.spec import ChangeTableSpec

ID_COLUMNS = ["source_partition", "source_offset"]


def ingest_raw_log(spark: SparkSession, lake: Lakehouse, records: DataFrame, clock: Column | None = None) -> None:
    """Batch ingest of broker records into the raw log, each record once.

    Only records of the table's topic are taken.  Records already in the raw log are
    skipped, so the job can be rerun or fed overlapping inputs.  Only held
    ids within the batch's offset range are read for that check, which the
    Parquet scan prunes by row-group statistics (offsets grow with time).
    """
    records = records.filter(F.col("topic") == lake.spec.topic)
    raw = raw_log(distinct_records(records), lake.spec, clock)
    held = lake.raw_log_table.read(spark)
    if held is not None:
        lo, hi = records.agg(F.min("offset"), F.max("offset")).first()
        if lo is None:
            return
        held_ids = held.filter(F.col("source_offset").between(lo, hi)).select(*ID_COLUMNS)
        raw = raw.join(held_ids, ID_COLUMNS, "left_anti")
    lake.raw_log_table.append(raw)


def read_raw_log(spark: SparkSession, lake: Lakehouse, ingested_from: str | None = None,
                 ingested_to: str | None = None) -> DataFrame:
    """The raw log as a batch, columns in their documented order.

    Optional inclusive ``ingest_date`` bounds (``yyyy-MM-dd``) prune the
    date partitions that are read.  Records whose contents were erased are
    left out, as nothing can be told from them; ``lake.raw_log_table`` has all.
    """
    df = lake.raw_log_table.read(spark)
    if df is None:
        df = spark.createDataFrame([], lake.raw_log_table.schema)
    df = df.filter(~F.col(ERASED).eqNullSafe(True))
    if ingested_from is not None:
        df = df.filter(F.col("ingest_date") >= F.lit(ingested_from).cast("date"))
    if ingested_to is not None:
        df = df.filter(F.col("ingest_date") <= F.lit(ingested_to).cast("date"))
    return df.select(*lake.raw_log_schema.names)


def tag_batch(raw: DataFrame, spec: ChangeTableSpec = TRANSACTIONS) -> DataFrame:
    """Conformed and rule-tagged changes of a raw-log batch."""
    return tag_rejections(conform(raw, spec), spec)


def quarantine_rejects(spark: SparkSession, lake: Lakehouse, tagged: DataFrame, clock: Column | None = None) -> int:
    """Appends the batch's rejected records not already quarantined.

    A record is identified by ``(source_partition, source_offset)``, so a
    rerun, a replayed micro-batch or a restart adds nothing it holds.  The
    held ids are read only within the batch's offset range, which the
    Parquet scan prunes by row-group statistics.  Nothing is written when
    there is nothing new; returns the number of rows appended.
    """
    rejects = rejected_changes(tagged, clock).dropDuplicates(ID_COLUMNS)
    held = lake.quarantine_table.read(spark)
    if held is not None:
        lo, hi = rejects.agg(F.min("source_offset"), F.max("source_offset")).first()
        if lo is None:
            return 0
        held_ids = held.filter(F.col("source_offset").between(lo, hi)).select(*ID_COLUMNS)
        rejects = rejects.join(held_ids, ID_COLUMNS, "left_anti")
    out = rejects.select(*lake.quarantine_schema.names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = out.count()
        if n:
            lake.quarantine_table.append(out)
        return n
    finally:
        out.unpersist()


@dataclass(frozen=True)
class LedgerWrite:
    version: int
    operation: str
    metrics: dict[str, str]


# Largest batch (rows, one per key) looked up in the ledger without shuffling it; only its keys are broadcast.
MERGE_BROADCAST_MAX_ROWS = BROADCAST_MAX_KEYS
# Rows of a batch for each file of its change set.
CHANGE_SET_FILE_ROWS = 50_000
# Share of the ledger's rows that its change sets may hold before they are folded in.
FOLD_SHARE = 0.2


def write_ledger(spark: SparkSession, lake: Lakehouse, tagged: DataFrame) -> LedgerWrite | None:
    """Merges the batch's latest valid change per key into the ledger.

    Creates the ledger when it is absent, even from an empty batch, so
    readers always find one.  A batch without a change that is new to
    an existing ledger leaves it as it is.
    """
    latest = latest_per_key(valid_changes(tagged), lake.spec.key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return merge_batch(spark, lake, latest, source_rows=latest.count())
    finally:
        latest.unpersist()


def merge_batch(spark: SparkSession, lake: Lakehouse, latest: DataFrame, source_rows: int | None = None,
                fold_share: float = FOLD_SHARE) -> LedgerWrite | None:
    """Brings the ledger to ``ledger ⊕ latest`` (one row per key) by writing only rows that change.

    The rows that ``latest`` creates or replaces become a change set, which
    readers see at once.  When the change sets since the last whole version
    would hold more than ``fold_share`` of the ledger, the ledger is also
    written whole, so reading it stays cheap and each row is rewritten a few
    times at most while the ledger grows.  Nothing is written, and None
    returned, if the ledger already holds every key as new or newer.

    Every write checks the ledger's constraints inside the write plan: a
    violating row fails the job and the previous version stays current.
    One history row is appended per merge.
    """
    columns = lake.ledger_schema.names
    version = lake.ledger.next_version(spark)
    latest = latest.select(*columns)
    if lake.ledger.current_version(spark) is None:
        obs = Observation(f"ledger_write_{version}")
        lake.ledger.write(enforce_constraints(latest.observe(obs, F.count(F.lit(1)).alias("rows")), lake.spec.constraints), version)
        return _written(spark, lake, version, "CREATE", obs.get["rows"], obs.get["rows"], 0)

    small = source_rows is not None and source_rows <= MERGE_BROADCAST_MAX_ROWS
    changed = changed_rows(latest, lake.ledger.read(spark), lake.spec.key, small)
    if source_rows is not None:  # files follow the size of the batch, not the session's number of shuffle partitions
        changed = changed.coalesce(math.ceil(source_rows / CHANGE_SET_FILE_ROWS) or 1)
    changed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, new = changed.agg(F.count(F.lit(1)), F.count_if(F.col(CHANGE_TYPE) == INSERT)).first()
        if not n:
            return None
        rows, pending = lake.ledger.count(spark)
        lake.ledger.change_sets.write(enforce_constraints(changed, lake.spec.constraints), version)
        if pending + n > fold_share * rows:
            lake.ledger.write(lake.ledger.read(spark, version), version)
        return _written(spark, lake, version, "MERGE", rows + new, new, n - new)
    finally:
        changed.unpersist()


def _written(spark: SparkSession, lake: Lakehouse, version: int, operation: str, rows: int, inserted: int, updated: int) -> LedgerWrite:
    metrics = {"numOutputRows": str(rows), "numInserted": str(inserted), "numUpdated": str(updated)}
    append_history(spark, lake, version, operation, metrics)
    return LedgerWrite(version, operation, metrics)


def append_history(spark: SparkSession, lake: Lakehouse, version: int, operation: str, metrics: dict[str, str]) -> None:
    """Appends one audit row for a ledger write (commit time from the session clock)."""
    pairs = [F.lit(x) for kv in sorted(metrics.items()) for x in kv]
    row = spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"),
        F.current_timestamp().alias("timestamp"),
        F.lit(operation).alias("operation"),
        (F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")).alias("operationMetrics"),
    )
    row.write.mode("append").parquet(lake.history)


def run_ledger(spark: SparkSession, lake: Lakehouse, raw: DataFrame, clock: Column | None = None) -> LedgerWrite | None:
    """Quarantine, then ledger, for one batch of raw-log rows.

    The tagged batch feeds both writes, so it is persisted for the run and
    released after; if an executor is lost its partitions are recomputed
    from the raw-log files.
    """
    tagged = tag_batch(raw, lake.spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine_rejects(spark, lake, tagged, clock)
        return write_ledger(spark, lake, tagged)
    finally:
        tagged.unpersist()


def read_ledger(spark: SparkSession, lake: Lakehouse) -> DataFrame | None:
    df = lake.ledger.read(spark)
    return None if df is None else df.select(*lake.ledger_schema.names)


def read_quarantine(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    df = lake.quarantine_table.read(spark)
    if df is None:
        return spark.createDataFrame([], lake.quarantine_schema)
    return df


def read_history(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Ledger write history, newest first."""
    df = read_appended(spark, lake.history, HISTORY_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], HISTORY_SCHEMA)
    return df.orderBy(F.col("version").desc())


def publish_gold(spark: SparkSession, lake: Lakehouse) -> int:
    """Rebuilds the whole daily summary from the current ledger.

    A full rebuild lets groups emptied by refunds or deletes vanish.  The
    result goes to a new version partitioned by ``transaction_date`` (one
    file per date), so readers switch only once it is complete.
    """
    source = lake.ledger.current_version(spark)
    ledger = read_ledger(spark, lake)
    if ledger is None:
        ledger = spark.createDataFrame([], lake.ledger_schema)
    version = lake.gold.next_version(spark)
    summary = daily_summary(ledger).repartition("transaction_date")
    lake.gold.write(summary, version, ["transaction_date"])
    built = spark.createDataFrame([(source,)], GOLD_SOURCE_SCHEMA)
    lake.gold_source.write(built, lake.gold_source.next_version(spark))
    return version


def gold_is_current(spark: SparkSession, lake: Lakehouse) -> bool:
    """Whether Gold was built from the ledger's current version."""
    built = lake.gold_source.read(spark)
    return built is not None and built.first()["ledger_version"] == lake.ledger.current_version(spark)


def read_gold(spark: SparkSession, lake: Lakehouse, version: int | None = None) -> DataFrame | None:
    df = lake.gold.read(spark, version)
    return None if df is None else df.select(*SUMMARY_COLUMNS)

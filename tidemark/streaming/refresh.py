"""Incremental ledger maintenance from the raw log read as a stream.

The raw log is read as a file stream, so each run sees only files that no
earlier run processed; the checkpoint remembers which.  Every micro-batch
goes through the batch ledger job (quarantine once per record, then a
guarded merge), which is idempotent, so a micro-batch replayed after a
failure changes nothing.  A scheduled refresh is the same query run with an
``availableNow`` trigger, followed by a Gold rebuild when it found anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.jobs import gold_is_current, publish_gold, run_ledger
from tidemark.plans.layout import Lakehouse
from tidemark.sources.tables import path_exists


def raw_log_source(spark: SparkSession, lake: Lakehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-log files as they are appended, since the log was last rewritten if it ever was."""
    reader = spark.readStream.schema(lake.raw_log_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(lake.raw_log_table.append_path(spark))
    return df.select(*lake.raw_log_schema.names)


def refresh_checkpoint(spark: SparkSession, lake: Lakehouse) -> str:
    """Where the refresh remembers the files it has read; a rewritten raw log starts a new record."""
    version = lake.raw_log_table.rewrites.current_version(spark)
    return lake.refresh_checkpoint if version is None else f"{lake.refresh_checkpoint}_v{version:08d}"


def start_ledger_stream(
    spark: SparkSession,
    lake: Lakehouse,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merges each micro-batch of new raw-log files into ledger and quarantine."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_ledger(batch.sparkSession, lake, batch)

    return (
        raw_log_source(spark, lake, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", refresh_checkpoint(spark, lake))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


@dataclass(frozen=True)
class RefreshRun:
    batches: int
    input_rows: int
    gold_version: int | None


def refresh(spark: SparkSession, lake: Lakehouse, max_files_per_trigger: int | None = None) -> RefreshRun:
    """One scheduled refresh: drain new raw-log files, then rebuild Gold.

    Runs must not overlap; the caller's scheduler runs one at a time.  A run
    that finds no new records (or no raw log yet) writes nothing, unless an
    earlier run stopped before it published Gold.
    """
    if not path_exists(spark, lake.raw_log_table.append_path(spark)):
        return RefreshRun(0, 0, None)
    q = start_ledger_stream(spark, lake, {"availableNow": True}, max_files_per_trigger)
    q.awaitTermination()
    progress = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
    rows = sum(int(p["numInputRows"]) for p in progress)
    due = lake.has_daily_summary and not gold_is_current(spark, lake)
    gold = publish_gold(spark, lake) if due else None
    return RefreshRun(len(progress), rows, gold)

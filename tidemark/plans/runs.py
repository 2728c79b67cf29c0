"""Queries that run the pipeline's jobs and return what they wrote.

Each function creates a fresh lakehouse under the session's
``spark.checkpoint.dir`` (a shared folder on a cluster), lands the raw log
from the broker records in the given tables folder, runs the jobs a
deployment runs, and returns the resulting table read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.conversions import utc_date, utc_timestamp_literal
from tidemark.ledger import ACCOUNTS, LEDGER_COLUMNS, MERCHANTS, NULL_MERCHANT_RULE, TRANSACTIONS, with_rules
from tidemark.operators.amounts import rolling_sales, summarize_sales
from tidemark.operators.changes import META_COLUMNS, conform
from tidemark.operators.clustering import cluster
from tidemark.operators.quality import tag_rejections, valid_changes
from tidemark.operators.upkeep import DEFAULT_RETENTION_HOURS, compact, delete_stale_files, stale_files
from tidemark.operators.upsert import CHANGE_TYPE, latest_per_key
from tidemark.operators.version_diff import version_diff
from tidemark.plans.added_columns import add_columns
from tidemark.plans.changefeed import CHANGE_MESSAGES, split_records, topic_records
from tidemark.plans.erasure import erase_deleted, read_erased_log
from tidemark.plans.incremental_gold import read_incremental_gold, update_gold
from tidemark.plans.jobs import (
    LedgerWrite,
    append_history,
    ingest_raw_log,
    merge_batch,
    publish_gold,
    quarantine_rejects,
    read_gold,
    read_history,
    read_ledger,
    read_quarantine,
    read_raw_log,
    run_ledger,
)
from tidemark.plans.layout import LEDGER_SCHEMA, SUMMARY_SCHEMA, Lakehouse, scratch_lakehouse
from tidemark.sources.broker import stream_records
from tidemark.spec import Constraint, Rule
from tidemark.streaming.ingest import start_ingest
from tidemark.streaming.lifecycle import read_lifecycles, start_lifecycles
from tidemark.streaming.refresh import refresh, start_ledger_stream

SPLIT_AT = "2026-04-16T00:00:00Z"
GOLD_VIEW = "gold_merchant_daily_summary"
LEDGER_VIEW = "silver_transactions"


def _landed(spark: SparkSession, tables_dir: str, label: str, split_at: str | None = None) -> tuple[Lakehouse, list[DataFrame]]:
    lake = scratch_lakehouse(spark, label)
    records = topic_records(spark, tables_dir)
    parts = list(split_records(records, split_at)) if split_at else [records]
    return lake, parts


def _full_refresh(spark: SparkSession, tables_dir: str, label: str) -> Lakehouse:
    lake, (records,) = _landed(spark, tables_dir, label)
    ingest_raw_log(spark, lake, records)
    run_ledger(spark, lake, read_raw_log(spark, lake))
    return lake


def _ledger(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    df = read_ledger(spark, lake)
    return df if df is not None else spark.createDataFrame([], LEDGER_SCHEMA)


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger job over the whole raw log: quarantine, then a guarded merge."""
    return _ledger(spark, _full_refresh(spark, tables_dir, "silver_upsert"))


def quarantine_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records set aside by the ledger job, each once."""
    return read_quarantine(spark, _full_refresh(spark, tables_dir, "quarantine_append"))


def gold_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published daily summary after a full refresh."""
    lake = _full_refresh(spark, tables_dir, "gold_daily_summary")
    publish_gold(spark, lake)
    return read_gold(spark, lake)


def gold_date_slice(spark: SparkSession, tables_dir: str, start: str = "2026-04-10", end: str = "2026-04-16") -> DataFrame:
    """Published Gold for business dates in ``[start, end]``; only those partitions are read."""
    lake = _full_refresh(spark, tables_dir, "gold_date_slice")
    publish_gold(spark, lake)
    gold = read_gold(spark, lake)
    return gold.filter(F.col("transaction_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def serve_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold registered as a SQL view and selected whole."""
    lake = _full_refresh(spark, tables_dir, "serve_gold")
    publish_gold(spark, lake)
    read_gold(spark, lake).createOrReplaceTempView(GOLD_VIEW)
    return spark.sql(f"SELECT * FROM {GOLD_VIEW}")


def serve_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger, soft-deleted rows included, registered as a SQL view."""
    lake = _full_refresh(spark, tables_dir, "serve_ledger")
    _ledger(spark, lake).createOrReplaceTempView(LEDGER_VIEW)
    return spark.sql(f"SELECT * FROM {LEDGER_VIEW}")


def refresh_crash_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine after a ledger run that stopped between its two writes, and a rerun.

    The first run gets a constraint that no row meets, so it fails when it
    writes the ledger, after the quarantine.  The rerun must repeat nothing.
    """
    lake, (records,) = _landed(spark, tables_dir, "refresh_crash_recovery")
    ingest_raw_log(spark, lake, records)
    failing = replace(lake, spec=replace(TRANSACTIONS, constraints=(Constraint("stopped", "false"),)))
    with suppress(PySparkException):
        run_ledger(spark, failing, read_raw_log(spark, lake))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    return read_quarantine(spark, lake)


def _two_runs(spark: SparkSession, tables_dir: str, label: str, split_at: str = SPLIT_AT,
              incremental: bool = False) -> Lakehouse:
    """Raw log landed in two parts, the ledger job run after each.

    The second run reads the whole raw log, or with ``incremental`` only the
    records landed since the first run.
    """
    lake, (early, late) = _landed(spark, tables_dir, label, split_at)
    ingest_raw_log(spark, lake, early)
    run_ledger(spark, lake, read_raw_log(spark, lake))
    ingest_raw_log(spark, lake, late)
    raw = read_raw_log(spark, lake)
    if incremental:
        new_ids = late.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
        raw = raw.join(new_ids.distinct(), ["source_partition", "source_offset"], "left_semi")
    run_ledger(spark, lake, raw)
    return lake


def write_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger write history after two runs (before and from the split), newest first."""
    return read_history(spark, _two_runs(spark, tables_dir, "write_history", incremental=True))


def stale_file_cleanup(spark: SparkSession, tables_dir: str,
                       retention_hours: float = DEFAULT_RETENTION_HOURS, delete: bool = False) -> DataFrame:
    """Ledger files the current version no longer uses, past the retention.

    A dry run by default; with ``delete`` the listed files this process
    wrote are removed and the listing is returned as it was before.
    """
    lake = _two_runs(spark, tables_dir, "stale_file_cleanup")
    listed = stale_files(spark, lake.ledger, retention_hours)
    if not delete:
        return listed
    kept = spark.createDataFrame(listed.collect(), listed.schema)
    delete_stale_files(spark, kept)
    return kept


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the ledger as fewer files and reports row and file counts."""
    lake = _full_refresh(spark, tables_dir, "ledger_compaction")
    c = compact(spark, lake.ledger, constraints=TRANSACTIONS.constraints)
    append_history(spark, lake, c.version, "OPTIMIZE", {"numOutputRows": str(c.rows_after)})
    return spark.createDataFrame(
        [(c.rows_before, c.rows_after, c.files_before, c.files_after, c.same_rows)],
        "rows_before bigint, rows_after bigint, files_before bigint, files_after bigint, same_rows boolean",
    )


def clustered_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger stored so that filters on merchant or creation date read few files, with each row's file."""
    lake = _full_refresh(spark, tables_dir, "clustered_ledger")
    version = cluster(spark, lake.ledger, F.col("merchant_id"), F.unix_micros("created_at"), TRANSACTIONS.key,
                      constraints=TRANSACTIONS.constraints)
    rows = lake.ledger.read(spark)
    append_history(spark, lake, version, "OPTIMIZE", {"numOutputRows": str(rows.count())})
    return rows.select(*LEDGER_COLUMNS, F.col("_metadata.file_name").alias("data_file"))


def ledger_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that differ between the ledger before the split and the one after it."""
    lake = _two_runs(spark, tables_dir, "ledger_version_diff")
    versions = lake.ledger.versions(spark)
    return version_diff(
        *(lake.ledger.read(spark, v) for v in (versions[0], versions[-1])), TRANSACTIONS.key,
        ("merchant_id", "amount", "currency", "status", "created_at", "updated_at", "is_deleted"), ("amount", "status", "is_deleted"))


def rolling_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale amounts of every seven days per currency, answered from stored daily summaries."""
    lake = _full_refresh(spark, tables_dir, "rolling_amount_percentiles")
    lake.daily_sales.write(summarize_sales(_ledger(spark, lake)), lake.daily_sales.next_version(spark))
    return rolling_sales(lake.daily_sales.read(spark))


def _daily_batches(spark: SparkSession, lake: Lakehouse, records: DataFrame, quarantine: bool = False) -> tuple[DataFrame, dict]:
    """The newest valid change per key of each UTC day of the broker timestamp, and the rows of each day.

    All days are computed in one windowed pass and stored by day, so that a
    merge reads the files of its own day only, however many days there are.
    With ``quarantine``, rejected changes are set aside as well.
    """
    ingest_raw_log(spark, lake, records)
    ids = records.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        utc_date(F.col("timestamp")).alias("batch_day"),
    ).distinct()
    raw = read_raw_log(spark, lake).join(ids, ["source_partition", "source_offset"])
    tagged = tag_rejections(conform(raw, TRANSACTIONS, meta=(*META_COLUMNS, "batch_day")), TRANSACTIONS)
    if quarantine:
        quarantine_rejects(spark, lake, tagged)
    latest = latest_per_key(valid_changes(tagged), TRANSACTIONS.key, within=("batch_day",))
    lake.daily_batches.write(latest.hint("rebalance", "batch_day"), lake.daily_batches.next_version(spark), ["batch_day"])
    per_day = lake.daily_batches.read(spark)
    return per_day, {r["batch_day"]: r["n"] for r in per_day.groupBy("batch_day").agg(F.count(F.lit(1)).alias("n")).collect()}


def _merge_day(spark: SparkSession, lake: Lakehouse, per_day: DataFrame, sizes: dict, day) -> LedgerWrite | None:
    batch = per_day.filter(F.col("batch_day") == F.lit(day)).select(*LEDGER_COLUMNS)
    return merge_batch(spark, lake, batch, source_rows=sizes[day])


def late_change_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily batches applied newest day first, then all replayed; returns the ledger.

    Each step merges one day into the written ledger, so the plan never
    grows with the number of batches.  The replay finds nothing newer and
    writes nothing.
    """
    lake, (records,) = _landed(spark, tables_dir, "late_change_replay")
    per_day, sizes = _daily_batches(spark, lake, records)
    for day in 2 * sorted(sizes, reverse=True):
        _merge_day(spark, lake, per_day, sizes, day)
    return _ledger(spark, lake)


def ledger_change_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that each daily batch created or replaced in the ledger, as readers can follow them."""
    lake, (records,) = _landed(spark, tables_dir, "ledger_change_sets")
    sets = [spark.createDataFrame([], LEDGER_SCHEMA).select(F.lit(None).cast("date").alias("batch_date"), F.lit("").alias(CHANGE_TYPE), "*")]
    per_day, sizes = _daily_batches(spark, lake, records, quarantine=True)
    for day in sorted(sizes):
        if written := _merge_day(spark, lake, per_day, sizes, day):
            sets.append(lake.ledger.changes(spark, written.version).select(F.lit(day).alias("batch_date"), CHANGE_TYPE, *LEDGER_COLUMNS))
    return reduce(DataFrame.unionByName, sets)


def incremental_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary kept current over daily batches, and when each group last changed."""
    lake, (records,) = _landed(spark, tables_dir, "incremental_gold")
    per_day, sizes = _daily_batches(spark, lake, records, quarantine=True)
    for day in sorted(sizes):
        _merge_day(spark, lake, per_day, sizes, day)
        update_gold(spark, lake, changed_on=day)
    return read_incremental_gold(spark, lake)


def deleted_data_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log after the contents of deleted transactions were erased from it."""
    lake, (records,) = _landed(spark, tables_dir, "deleted_data_erasure")
    ingest_raw_log(spark, lake, records)
    erase_deleted(spark, lake)
    return read_erased_log(spark, lake)


def ledger_added_column(spark: SparkSession, tables_dir: str, added: str = "memo", rollout: str = "2026-04-24T00:00:00Z") -> DataFrame:
    """The ledger with a text column that the source added later, also filled for changes merged before the rollout."""
    lake, (early, late) = _landed(spark, tables_dir, "ledger_added_column", rollout)
    ingest_raw_log(spark, lake, early)
    run_ledger(spark, lake, read_raw_log(spark, lake))
    lake = add_columns(spark, lake, T.StructField(added, T.StringType()))
    ingest_raw_log(spark, lake, late)
    run_ledger(spark, lake, read_raw_log(spark, lake))
    return read_ledger(spark, lake)


def _stream_land(spark: SparkSession, tables_dir: str, lake: Lakehouse, records_filter=None) -> None:
    table = f"{tables_dir}/{CHANGE_MESSAGES}.parquet"
    one = spark.read.parquet(table).select("_metadata.file_name").first()
    if one and one["file_name"] == f"{CHANGE_MESSAGES}.parquet":  # a single file, which only its folder can stream
        src = stream_records(spark, tables_dir, file_glob=f"{CHANGE_MESSAGES}.parquet")
    else:
        src = stream_records(spark, table)
    if records_filter is not None:
        src = src.filter(records_filter)
    q = start_ingest(src, lake, {"availableNow": True})
    q.awaitTermination()


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the transaction topic into the raw log and returns it."""
    lake = scratch_lakehouse(spark, "bronze_ingest")
    _stream_land(spark, tables_dir, lake)
    return read_raw_log(spark, lake)


def streaming_ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger and quarantine maintained micro-batch by micro-batch from the raw log.

    The raw log is landed in two parts.  The stream drains each and resumes
    from its checkpoint for the second, so ledger rewrites do not grow with
    the number of files.
    """
    lake, (early, late) = _landed(spark, tables_dir, "streaming_ledger_upsert", SPLIT_AT)
    for landed in (early, late):
        ingest_raw_log(spark, lake, landed)
        start_ledger_stream(spark, lake, {"availableNow": True}).awaitTermination()
    return _ledger(spark, lake)


def transaction_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each transaction first had each status, kept by a stream that stops and resumes once."""
    lake, parts = _landed(spark, tables_dir, "transaction_lifecycle", SPLIT_AT)
    for landed in parts:
        ingest_raw_log(spark, lake, landed)
        start_lifecycles(spark, lake).awaitTermination()
    return read_lifecycles(spark, lake)


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three scheduled runs: after each raw-log landing, and one with nothing new.

    Returns Gold after the last run.
    """
    lake, (early, late) = _landed(spark, tables_dir, "scheduled_refresh", SPLIT_AT)
    ingest_raw_log(spark, lake, early)
    refresh(spark, lake)
    ingest_raw_log(spark, lake, late)
    refresh(spark, lake)
    refresh(spark, lake)
    gold = read_gold(spark, lake)
    return gold if gold is not None else spark.createDataFrame([], SUMMARY_SCHEMA)


def raw_log_backfill(spark: SparkSession, tables_dir: str, streamed_from: str = SPLIT_AT) -> DataFrame:
    """Raw log of a stream that started late, completed from an archive of all records.

    ``load_mode`` tells which of the two brought a record in.
    """
    lake = scratch_lakehouse(spark, "raw_log_backfill")
    _stream_land(spark, tables_dir, lake, F.col("timestamp") >= utc_timestamp_literal(streamed_from))
    ids = ["source_partition", "source_offset"]
    streamed = read_raw_log(spark, lake).select(*ids, F.lit("stream").alias("load_mode"))  # the files there are now
    ingest_raw_log(spark, lake, topic_records(spark, tables_dir))
    raw = read_raw_log(spark, lake)
    return raw.join(streamed, ids, "left").select(*raw.columns, F.coalesce("load_mode", F.lit("backfill")).alias("load_mode"))


def captured_tables_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of all three captured tables, each kept from its own topic in one lakehouse."""
    root = scratch_lakehouse(spark, "captured_tables_refresh").root
    tables = []
    for spec in (TRANSACTIONS, MERCHANTS, ACCOUNTS):
        lake = Lakehouse(root, spec)
        _stream_land(spark, tables_dir, lake)
        refresh(spark, lake)
        rows = read_ledger(spark, lake)
        rows = rows if rows is not None else spark.createDataFrame([], lake.ledger_schema)
        tables.append(rows.select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), "merchant_id", "created_at",
            "is_deleted", "source_ts_ms", "source_offset"))
    return tables[0].union(tables[1]).union(tables[2])


def rule_change_reprocess(spark: SparkSession, tables_dir: str, rules: Sequence[Rule] = (NULL_MERCHANT_RULE,)) -> DataFrame:
    """Ledger rows that further rules would remove or replace.

    The raw log is processed again under those rules into a ledger and
    quarantine of their own, beside the current ones, which stay as they are.
    """
    lake = _full_refresh(spark, tables_dir, "rule_change_reprocess")
    beside = Lakehouse(f"{lake.root}/more_rules", with_rules(lake.spec, *rules))
    run_ledger(spark, beside, read_raw_log(spark, lake))
    key, shown = lake.spec.key, ("source_ts_ms", "source_offset", "amount")
    old, new = (
        _ledger(spark, x).select(key, *[F.col(c).alias(f"{side}_{c}") for c in shown])
        for side, x in (("old", lake), ("new", beside))
    )
    same = F.col("old_source_ts_ms").eqNullSafe(F.col("new_source_ts_ms")) & F.col("old_source_offset").eqNullSafe(F.col("new_source_offset"))
    return old.join(new, key, "left").filter(~same).select(
        key, F.when(F.col("new_source_offset").isNull(), "REMOVED").otherwise("REPLACED").alias("effect"),
        *[f"{side}_{c}" for side in ("old", "new") for c in shown])

"""Lazy plans from a folder of landed tables to each layer of the pipeline.

Nothing here writes.  Each function returns a DataFrame whose whole chain,
broker records to the requested layer, is one Catalyst plan, so filters and
column pruning reach the Parquet scan.  Deduplication of exact record copies
is applied only where a result counts records; the ledger and the summary do
not need it, because copies of a record are equal and tie exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.ledger import LEDGER_COLUMNS, TRANSACTIONS
from tidemark.operators.changes import conform, raw_log
from tidemark.operators.quality import tag_rejections, valid_changes
from tidemark.operators.upsert import latest_per_key
from tidemark.sources.broker import distinct_records, read_records
from tidemark.spec import ChangeTableSpec

CHANGE_MESSAGES = "change_messages"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def topic_records(spark: SparkSession, tables_dir: str, spec: ChangeTableSpec = TRANSACTIONS) -> DataFrame:
    """Broker records of one captured table."""
    return read_records(spark, table_path(tables_dir, CHANGE_MESSAGES), [spec.topic])


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, CHANGE_MESSAGES))


def split_records(records: DataFrame, at: str) -> tuple[DataFrame, DataFrame]:
    """Records before and from a broker time (UTC ISO text)."""
    from tidemark.functions.conversions import utc_timestamp_literal

    t = utc_timestamp_literal(at)
    return records.filter(F.col("timestamp") < t), records.filter(F.col("timestamp") >= t)


def raw_changes(records: DataFrame, spec: ChangeTableSpec = TRANSACTIONS, distinct: bool = True,
                clock: Column | None = None) -> DataFrame:
    """The raw log of ``records``: one row per record when ``distinct``."""
    return raw_log(distinct_records(records) if distinct else records, spec, clock)


def conformed_changes(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """One typed transaction row per record.

    Copies of a record conform to equal rows, so they are merged after the
    projection, on 13 narrow columns instead of the raw message.
    """
    return conform(raw_log(records, TRANSACTIONS, clock), TRANSACTIONS).select(*LEDGER_COLUMNS).distinct()


def tagged_changes(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Conformed changes with the first failing rule's reason."""
    return tag_rejections(conformed_changes(records, clock), TRANSACTIONS)


def valid_of(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Valid conformed changes; copies of a record are not merged."""
    conformed = conform(raw_log(records, TRANSACTIONS, clock), TRANSACTIONS).select(*LEDGER_COLUMNS)
    return valid_changes(tag_rejections(conformed, TRANSACTIONS))


def ledger_of(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """The current-state ledger over ``records``: newest valid change per key.

    Equal to folding the records in any batching, so it is the reference
    result for the written ledger.  No copy deduplication is needed here.
    """
    return latest_per_key(valid_of(records, clock), TRANSACTIONS.key).select(*LEDGER_COLUMNS)


def state_of(records: DataFrame, spec: ChangeTableSpec) -> DataFrame:
    """Current state of a table without quality rules (merchants, accounts).

    Records without a key are ignored; the newest change per key wins by the
    ledger's order, and deletes are kept as soft-deleted rows.
    """
    conformed = conform(raw_log(records, spec), spec, meta=("source_partition", "source_offset"))
    latest = latest_per_key(conformed, spec.key)
    return latest.select(*spec.fields, "is_deleted", "source_ts_ms", "source_offset")


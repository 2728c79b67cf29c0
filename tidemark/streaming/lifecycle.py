"""When each transaction was first seen, pending, settled, refunded and deleted, kept by the stream.

The state of every transaction is held in the stream's state store (RocksDB,
so it may exceed an executor's memory).  A micro-batch appends the rows of the
transactions it changed, and readers take the row with the most changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.conversions import epoch_millis_timestamp
from tidemark.functions.ordering import OFFSET, PARTITION, TS
from tidemark.ledger import REFUNDED, SETTLED
from tidemark.operators.quality import valid_changes
from tidemark.plans.jobs import tag_batch
from tidemark.plans.layout import Lakehouse
from tidemark.streaming.refresh import raw_log_source

PENDING = "PENDING"
FOLD_AFTER = 50  # micro-batches between rewrites that keep one row per transaction
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """A query keeps the settings it is started with, so the session gets its own back."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def lifecycles(valid: DataFrame, key: str) -> DataFrame:
    """One row per transaction from its valid changes, in whatever order they come."""

    def first(when=F.lit(True)):
        return epoch_millis_timestamp(F.min(F.when(when, F.col(TS))))

    deleted = F.col("is_deleted")
    newest = F.max(F.struct(TS, OFFSET, PARTITION, "status", "is_deleted"))
    return valid.groupBy(key).agg(
        newest["status"].alias("status"), newest["is_deleted"].alias("is_deleted"), F.count("*").alias("changes"),
        first().alias("first_seen_at"), *[first(~deleted & (F.col("status") == s)).alias(f"first_{s.lower()}_at") for s in (PENDING, SETTLED, REFUNDED)],
        first(deleted).alias("first_deleted_at"))


def start_lifecycles(spark: SparkSession, lake: Lakehouse, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the table of lifecycles up to date with the raw log; resumes where it stopped.

    A micro-batch repeated after a failure appends equal rows again, which
    readers don't notice.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        lake.lifecycles.append(batch)
        if batch_id % FOLD_AFTER == FOLD_AFTER - 1:
            lake.lifecycles.rewrite(read_lifecycles(batch.sparkSession, lake))

    found = lifecycles(valid_changes(tag_batch(raw_log_source(spark, lake, max_files_per_trigger), lake.spec)), lake.spec.key)
    with _state_on_disk(spark):
        return (found.writeStream.outputMode("update").foreachBatch(append)
                .option("checkpointLocation", lake.lifecycles_checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_lifecycles(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The current row of each transaction."""
    rows = lake.lifecycles.read(spark)
    if rows is None:
        return spark.createDataFrame([], lake.lifecycles.schema)
    return rows.groupBy(lake.spec.key).agg(F.max_by(F.struct("*"), "changes").alias("newest")).select("newest.*")

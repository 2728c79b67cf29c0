"""Continuous ingest of a change topic into the raw log (Structured Streaming).

Each micro-batch goes through the batch ingest, which appends the records
whose ``(partition, offset)`` the raw log does not hold.  So a micro-batch
replayed after a failure, a restart and a backfill beside the stream all
leave one row per record, and the query keeps no state but its read position.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.jobs import ingest_raw_log
from tidemark.plans.layout import Lakehouse

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def start_ingest(
    records: DataFrame,
    lake: Lakehouse,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts the raw-log ingest; every 5 seconds unless ``trigger`` says otherwise.

    ``records`` may hold several topics; the lakehouse's specification picks
    its own.  Pass ``{"availableNow": True}`` to drain what is there and stop.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        taken = batch.filter(F.col("topic") == lake.spec.topic).persist(StorageLevel.MEMORY_AND_DISK)  # the ingest looks at it more than once
        try:
            ingest_raw_log(batch.sparkSession, lake, taken)
        finally:
            taken.unpersist()

    w = (
        records.writeStream.foreachBatch(append)
        .option("checkpointLocation", lake.raw_log_checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        w = w.queryName(query_name)
    return w.start()

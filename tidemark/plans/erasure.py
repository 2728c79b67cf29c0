"""Taking deleted rows' data out of the raw log and the quarantine.

A soft delete leaves every earlier message of the row in the raw log.  The
erasure rewrites the log beside itself with those contents gone; readers
switch once it is complete, and the ledger keeps its tombstones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import parse_variant, variant_envelope, variant_typed_member
from tidemark.operators.changes import resolve_image_field
from tidemark.operators.joins import BROADCAST_MAX_KEYS
from tidemark.operators.upsert import tombstones
from tidemark.plans.layout import ERASED, Lakehouse
from tidemark.streaming.refresh import refresh

CONTENTS = ("before_image", "after_image", "raw_json")


def row_key(key: str) -> Column:
    """The key of the row that a raw-log record is about: from its images, else from the broker's key.

    So tombstones and messages that cannot be parsed are found as well.
    """
    broker_key = variant_envelope(parse_variant(F.col("kafka_key").cast("binary")))
    return F.coalesce(resolve_image_field(key), variant_typed_member(broker_key, key, "STRING", "string"))


def without_contents(raw: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """``raw`` with ``erased`` set, and images and message NULL, for records of the keys in ``deleted``.

    The keys are broadcast if there are few enough of them; otherwise both
    sides shuffle, and adaptive execution splits rows with very many changes.
    """
    keys = deleted.select(F.col(key).alias("_deleted")).dropna().distinct()
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_MAX_KEYS else keys
    erased = F.col("_deleted").isNotNull() | F.col(ERASED).eqNullSafe(True)
    marked = raw.withColumn("_row_key", row_key(key)).join(keys, F.col("_row_key") == F.col("_deleted"), "left").withColumn(ERASED, erased)
    return marked.select(*[F.when(~F.col(ERASED), F.col(c)).alias(c) if c in CONTENTS else F.col(c) for c in raw.columns])


def erase_deleted(spark: SparkSession, lake: Lakehouse) -> bool:
    """Erases the contents of soft-deleted rows from raw log and quarantine; returns whether there were any.

    The ledger is refreshed first, so that a row revived in the meantime
    keeps its data.  Stop ingest and refresh while this runs, and start them
    again afterwards: they then go on in the rewritten log.  A run that
    stopped half-way can be repeated.
    """
    refresh(spark, lake)
    ledger, raw = lake.ledger.read(spark), lake.raw_log_table.read(spark)
    if ledger is None or raw is None:
        return False
    rewritten = without_contents(raw, tombstones(ledger), lake.spec.key)
    already = F.col(ERASED).eqNullSafe(True)
    if rewritten.filter(ERASED).count() > raw.filter(already).count():
        lake.raw_log_table.rewrite(rewritten)
    held = lake.quarantine_table.read(spark)
    if held is not None:
        ids = ["source_partition", "source_offset"]
        gone = lake.raw_log_table.read(spark).filter(ERASED).select(*ids)
        kept = held.join(gone, ids, "left_anti").select(*held.columns)
        if kept.count() < held.count():
            lake.quarantine_table.rewrite(kept)
    return not lake.raw_log_table.read(spark).filter(ERASED).isEmpty()


def read_erased_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Every record of the raw log, with ``erased``."""
    raw = lake.raw_log_table.read(spark)
    raw = spark.createDataFrame([], lake.raw_log_table.schema) if raw is None else raw
    return raw.withColumn(ERASED, F.col(ERASED).eqNullSafe(True))

"""Columns that the source added after the ledger was first kept."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.ledger import with_added_fields
from tidemark.operators.changes import conform, read_images_again
from tidemark.operators.quality import enforce_constraints
from tidemark.plans.jobs import ID_COLUMNS, append_history, read_raw_log
from tidemark.plans.layout import Lakehouse


def add_columns(spark: SparkSession, lake: Lakehouse, *fields: T.StructField) -> Lakehouse:
    """The same lakehouse with further image fields in its tables, filled for rows merged earlier.

    Files written before lack the columns and read as NULL there, and readers
    that use the old ``lake`` don't see them.  Later jobs take the returned one.

    The raw log keeps each message's text, so the values of earlier rows are
    parsed from the change each row came from.  They are written as one new
    ledger version, or not at all if there is nothing to fill: a repeated call
    changes nothing.  Call it again if changes ingested before the first call
    were merged after it.
    """
    wider = replace(lake, spec=with_added_fields(lake.spec, *fields))
    ledger, names = wider.ledger.read(spark), [f.name for f in fields]
    if ledger is None:
        return wider
    earlier = conform(read_images_again(read_raw_log(spark, wider), wider.spec), wider.spec)
    known = earlier.select(*ID_COLUMNS, F.struct(*names).alias("_known")).filter(F.coalesce(*[F.col(f"_known.{c}").cast("string") for c in names]).isNotNull())
    known = known.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fillable = reduce(or_, [F.col(c).isNull() & F.col(f"_known.{c}").isNotNull() for c in names])
        n = ledger.join(known, ID_COLUMNS).filter(fillable).count()
        if n:
            filled = {c: F.coalesce(c, f"_known.{c}").alias(c) for c in names}
            rows = ledger.join(known, ID_COLUMNS, "left").select(*[filled.get(c, F.col(c)) for c in ledger.columns])
            version = wider.ledger.next_version(spark)
            wider.ledger.write(enforce_constraints(rows, wider.spec.constraints), version)
            append_history(spark, wider, version, "ADD COLUMNS", {"numUpdated": str(n)})
    finally:
        known.unpersist()
    return wider

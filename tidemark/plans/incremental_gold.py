"""The daily summary kept current from ledger changes, without reading the ledger again.

Every ledger version leaves the rows it created or replaced; what they add to
and take from each group is stored under the version's number.  The summary
is the sum of these parts, so a run that stops at any point is simply
continued: parts that are there are not made again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.summary import add_up_changes, summary_changes, summary_of_changes
from tidemark.operators.upsert import REPLACED
from tidemark.plans.layout import SUMMARY_CHANGES_SCHEMA, Lakehouse

FOLD_AFTER = 16  # parts that are read together before they are added up on disk


def _parts(spark: SparkSession, lake: Lakehouse) -> tuple[DataFrame, int]:
    """The stored sums and the parts after them, and how many parts those are."""
    totals = lake.gold_totals.current_version(spark)
    later = [v for v in lake.gold_changes.versions(spark) if totals is None or v > totals]
    paths = [lake.gold_changes.version_path(v) for v in later] + ([] if totals is None else [lake.gold_totals.version_path(totals)])
    if not paths:
        return spark.createDataFrame([], SUMMARY_CHANGES_SCHEMA), 0
    return spark.read.schema(SUMMARY_CHANGES_SCHEMA).parquet(*paths), len(later)


def update_gold(spark: SparkSession, lake: Lakehouse, changed_on: dt.date | None = None) -> int | None:
    """Adds what the ledger changed since the last update; only groups it touched are written.

    ``changed_on`` is the date to note for them (today by default).  Returns
    the ledger version that the summary now stands for, or None if it is
    already current.
    """
    now, done = lake.ledger.current_version(spark), lake.gold_changes.current_version(spark)
    if now is None or now == done:
        return None
    if done is None:
        before = lake.ledger.change_sets.schema[REPLACED].dataType
        changes = lake.ledger.read(spark).withColumn(REPLACED, F.lit(None).cast(before))
    else:
        changes = reduce(DataFrame.unionByName, [lake.ledger.changes(spark, v) for v in lake.ledger.versions(spark) if v > done])
    day = F.current_date() if changed_on is None else F.lit(changed_on)
    lake.gold_changes.write(summary_changes(changes).withColumn("changed_on", day), now)
    parts, n = _parts(spark, lake)
    if n > FOLD_AFTER:
        lake.gold_totals.write(add_up_changes(parts).select(*SUMMARY_CHANGES_SCHEMA.names), now)
    return now


def read_incremental_gold(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The complete daily summary as of the last update, with ``changed_on`` per group."""
    return summary_of_changes(_parts(spark, lake)[0])

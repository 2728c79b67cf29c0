"""Joining rows with the version of another row that was in effect at their time.

Spark has no as-of join, and a range join compares each row with every version
of its key.  Here rows and versions are put into one order per key, where each
row takes the last version before it.  The order is cut into slots of time, so
that a key with very many rows spreads over tasks, and every slot begins with
the version that the slots before it leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_MS = 3_600_000
ALWAYS = -(2**63)  # the time of a version that was in effect from the beginning


def version_in_effect(rows: DataFrame, versions: DataFrame, key: str, at: str, slot: int = SLOT_MS) -> DataFrame:
    """``rows`` with ``version``: the latest of their ``key`` whose time isn't after ``at``, or NULL.

    ``versions`` holds ``key``, ``at`` (a number, as in ``rows``) and the
    struct ``version``, with one row per key and time.  Rows without a key or
    a time are left out.
    """
    place = F.floor(F.col(at) / slot).alias("_slot")
    rows = rows.dropna(subset=[key, at])
    known = versions.select(key, place, F.col(at).alias("_at"), "version")
    slots = rows.select(key, place).distinct().select(key, "_slot", F.lit(None).cast("long").alias("_at"), F.lit(None).alias("version"))
    last = slots.union(known).groupBy(key, "_slot").agg(F.max_by("version", "_at").alias("version"))
    before = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_slot", F.lit(ALWAYS).alias("_at"), F.last("version", True).over(before).alias("version"))

    both = known.union(carried.filter("version IS NOT NULL")).select("*", F.lit(None).alias("_row")).union(
        rows.select(key, place, F.col(at), F.lit(None), F.struct("*")))
    order = Window.partitionBy(key, "_slot").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("version", F.last("version", True).over(order)).filter("_row IS NOT NULL").select("_row.*", "version")

"""What a table's changes say about its past: row versions and daily bookings.

Both need each change's predecessor within its key.  A key may have very many
changes, so they are first cut down per key and day, where the window that
does it spreads over tasks; only what is left meets in one window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conversions import MILLIS_PER_DAY, epoch_millis_date, epoch_millis_timestamp
from tidemark.functions.ordering import TS
from tidemark.ledger import REFUNDED, SETTLED
from tidemark.operators.upsert import latest_per_key

DAY = "_day"


def _with_day(changes: DataFrame) -> DataFrame:
    """Changes with their capture day as a number, which keeps their order."""
    return changes.withColumn(DAY, F.floor(F.col(TS) / MILLIS_PER_DAY))


def _where_different(changes: DataFrame, tracked: Sequence[str], *partition: str) -> DataFrame:
    """Each partition's first change, and those whose tracked values differ from the change before."""
    w = Window.partitionBy(*partition).orderBy(F.col(TS).asc_nulls_first())
    values = F.struct(*tracked)
    return changes.withColumn("_before", F.lag(values).over(w)).filter(~F.col("_before").eqNullSafe(values)).drop("_before")


def version_history(changes: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Type-2 history of ``tracked`` columns and ``is_deleted``: one row per version.

    A version starts where one of them differs from the change before.  Of a
    key's changes in one millisecond only the one with the greatest offset
    counts.  ``valid_to`` is exclusive.  Changes without a capture time are the
    oldest, and their version has no ``valid_from``.
    """
    watched = [*tracked, "is_deleted"]
    newest = _with_day(latest_per_key(changes, key, within=(TS,)).select(key, *watched, TS))
    versions = _where_different(_where_different(newest, watched, key, DAY), watched, key)
    w = Window.partitionBy(key).orderBy(F.col(TS).asc_nulls_first())
    start = epoch_millis_timestamp(F.col(TS))
    return versions.select(
        key, *watched, start.alias("valid_from"), F.lead(start).over(w).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(w).alias("is_current"), TS)


def _held(when: Column) -> Column:
    return F.when(~F.col("is_deleted") & when, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))


def settlement_journal(valid: DataFrame, key: str) -> DataFrame:
    """Sales, refunds and net by the day they were captured, per merchant and currency.

    Every change takes back what its transaction held before, under the old
    merchant and currency, and books what it holds now.  Bookings of one
    transaction on one day cancel out except for the first taken back and the
    last made, so the newest change per transaction and day is enough.
    """
    daily = latest_per_key(_with_day(valid), key, within=(DAY,))
    now = F.struct(
        "merchant_id", "currency",
        _held(F.col("status").isin(SETTLED, REFUNDED)).alias("sales"), _held(F.col("status") == REFUNDED).alias("refunds"))
    before = F.lag("now").over(Window.partitionBy(key).orderBy(F.col(DAY).asc_nulls_first()))
    steps = daily.select(key, DAY, epoch_millis_date(F.col(TS)).alias("booking_date"), now.alias("now")).withColumn("before", before)
    taken_back = F.struct("before.merchant_id", "before.currency", (-F.col("before.sales")).alias("sales"), (-F.col("before.refunds")).alias("refunds"))
    booked = steps.select("booking_date", F.inline(F.array("now", taken_back)))
    return (
        booked.groupBy("booking_date", "merchant_id", "currency")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("sales"),
             F.coalesce(F.sum("refunds"), F.lit(0)).cast("decimal(28,2)").alias("refunds"))
        .filter("sales != 0 OR refunds != 0")
        .withColumn("net", (F.col("sales") - F.col("refunds")).cast("decimal(28,2)"))
    )

"""The daily merchant summary published from the live ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.conversions import utc_date
from tidemark.ledger import REFUNDED, SETTLED
from tidemark.operators.upsert import REPLACED, live_rows

SUMMARY_COLUMNS = (
    "merchant_id",
    "transaction_date",
    "currency",
    "total_transactions",
    "settled_count",
    "refunded_count",
    "total_settled_volume",
    "total_refunded_volume",
    "net_revenue",
)


SUMMARY_GROUP = SUMMARY_COLUMNS[:3]
SUMMARY_COUNTS = SUMMARY_COLUMNS[3:6]
SUMMARY_SUMS = ("_settled", "_refunded")


def business_date(ledger: DataFrame) -> DataFrame:
    """Adds ``transaction_date``: the UTC date of ``created_at``."""
    return ledger.withColumn("transaction_date", utc_date(F.col("created_at")))


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Per merchant, UTC business date and currency, over live rows.

    NULL keys form their own groups and text is compared exactly, so no
    currency is converted.  Money is summed exactly in decimal and turned
    into double only at the end; net revenue may be negative because a sale
    refunded later counts as refunded on the sale's date.  All measures share
    one partial + final hash aggregate, i.e. one shuffle.
    """
    live = business_date(live_rows(ledger))
    status, amount = F.col("status"), F.col("amount")
    settled = F.coalesce(F.sum(F.when(status == SETTLED, amount)), F.lit(0).cast("decimal(18,2)"))
    refunded = F.coalesce(F.sum(F.when(status == REFUNDED, amount)), F.lit(0).cast("decimal(18,2)"))
    agg = live.groupBy("merchant_id", "transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(status == SETTLED).alias("settled_count"),
        F.count_if(status == REFUNDED).alias("refunded_count"),
        settled.alias("_settled"),
        refunded.alias("_refunded"),
    )
    return _published(agg)


def _published(exact: DataFrame, *more: str) -> DataFrame:
    """The summary's columns from counts and exact sums."""
    return exact.select(
        *SUMMARY_GROUP,
        *SUMMARY_COUNTS,
        F.col("_settled").cast("double").alias("total_settled_volume"),
        F.col("_refunded").cast("double").alias("total_refunded_volume"),
        (F.col("_settled") - F.col("_refunded")).cast("double").alias("net_revenue"),
        *more,
    )


def summary_changes(changes: DataFrame) -> DataFrame:
    """What changed ledger rows add to each group of the daily summary, exactly.

    ``changes`` are new ledger rows, each with the row it took the place of
    in ``replaced`` (NULL for a new key).  New rows count for their group and
    replaced ones against theirs, so a row that moved to another merchant,
    date or currency corrects both.  Groups whose figures stay are left out.
    """
    columns = ["merchant_id", "created_at", "currency", "status", "amount", "is_deleted"]
    replaced = changes.filter(F.col(REPLACED).isNotNull()).select(*[f"{REPLACED}.{c}" for c in columns], F.lit(-1).alias("_sign"))
    rows = business_date(live_rows(changes.select(*columns, F.lit(1).alias("_sign")).union(replaced)))
    status, sign = F.col("status"), F.col("_sign")
    amount = F.when(sign > 0, F.col("amount")).otherwise(-F.col("amount"))
    none = F.lit(0).cast("decimal(28,2)")
    summed = rows.groupBy(*SUMMARY_GROUP).agg(
        F.sum(sign).alias("total_transactions"),
        F.coalesce(F.sum(F.when(status == SETTLED, sign)), F.lit(0)).alias("settled_count"),
        F.coalesce(F.sum(F.when(status == REFUNDED, sign)), F.lit(0)).alias("refunded_count"),
        F.coalesce(F.sum(F.when(status == SETTLED, amount)), none).alias("_settled"),
        F.coalesce(F.sum(F.when(status == REFUNDED, amount)), none).alias("_refunded"),
    )
    return summed.filter(" or ".join(f"{c} != 0" for c in (*SUMMARY_COUNTS, *SUMMARY_SUMS)))


def add_up_changes(parts: DataFrame) -> DataFrame:
    """One row per group from :func:`summary_changes` of any number of batches, with the last ``changed_on``.

    Groups without a live transaction are gone.
    """
    sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in (*SUMMARY_COUNTS, *SUMMARY_SUMS)]
    return parts.groupBy(*SUMMARY_GROUP).agg(*sums, F.max("changed_on").alias("changed_on")).filter("total_transactions > 0")


def summary_of_changes(parts: DataFrame) -> DataFrame:
    """The daily summary, and when each group's figures last changed, from the changes of all batches."""
    return _published(add_up_changes(parts), "changed_on")

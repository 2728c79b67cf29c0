"""Merchant fees applied to settled transactions, as of the transaction time.

Spark has no as-of join, so it is written as a range join: each merchant's
fee changes become validity intervals ``[from_ms, to_ms)`` (a window per
merchant, whose history is small), and transactions join them on the
merchant key plus the interval predicate.  The interval table is broadcast
only when its counted size is within a bound; otherwise the join shuffles on
the merchant and adaptive execution splits a hot merchant's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.ledger import SETTLED
from tidemark.operators.upsert import live_rows
from tidemark.operators.summary import business_date

# Largest interval table shipped to every executor.
BROADCAST_MAX_INTERVALS = 2_000_000
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def fee_intervals(merchant_changes: DataFrame) -> DataFrame:
    """Validity intervals of each merchant's fee rate.

    ``merchant_changes`` holds one conformed merchant change per record.
    A change with a capture time and a fee starts an interval that ends at
    the merchant's next such change (by capture time, then offset).  The
    earliest known rate also applies before it, since a snapshot describes
    the state the merchant already had.
    """
    versions = merchant_changes.filter(
        F.col("merchant_id").isNotNull() & F.col("fee_percentage").isNotNull() & F.col("source_ts_ms").isNotNull()
    ).select("merchant_id", "source_ts_ms", "source_offset", "fee_percentage")
    w = Window.partitionBy("merchant_id").orderBy("source_ts_ms", "source_offset")
    return versions.select(
        "merchant_id",
        F.when(F.row_number().over(w) == 1, F.lit(LONG_MIN)).otherwise(F.col("source_ts_ms")).alias("from_ms"),
        F.coalesce(F.lead("source_ts_ms").over(w), F.lit(LONG_MAX)).alias("to_ms"),
        "fee_percentage",
    )


def fee_revenue(ledger: DataFrame, intervals: DataFrame, max_broadcast: int = BROADCAST_MAX_INTERVALS) -> DataFrame:
    """Settled volume, fees and net after fees per merchant, UTC day and currency.

    Fees are the exact decimal sum of ``amount * fee_percentage`` with the
    rate in effect at ``created_at``.  Transactions without a merchant, a
    creation time or a known rate are counted in ``unpriced_transactions``
    and add no fee, so the volumes add up to everything settled.
    """
    settled = business_date(live_rows(ledger)).filter(F.col("status") == SETTLED).select(
        "merchant_id", "transaction_date", "currency", "amount",
        F.unix_millis(F.col("created_at")).alias("_t"),
    )
    n = intervals.count()
    right = F.broadcast(intervals) if n <= max_broadcast else intervals
    cond = (
        (settled["merchant_id"] == right["merchant_id"])
        & (right["from_ms"] <= settled["_t"])
        & (settled["_t"] < right["to_ms"])
    )
    priced = settled.join(right, cond, "left_outer").select(
        settled["merchant_id"], "transaction_date", "currency", "amount", "fee_percentage"
    )
    fee = F.col("amount") * F.col("fee_percentage")
    agg = priced.groupBy("merchant_id", "transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("settled_transactions"),
        F.count_if(F.col("fee_percentage").isNull()).alias("unpriced_transactions"),
        F.sum("amount").alias("_volume"),
        F.coalesce(F.sum(fee), F.lit(0)).alias("_fees"),
    )
    return agg.select(
        "merchant_id", "transaction_date", "currency", "settled_transactions", "unpriced_transactions",
        F.col("_volume").cast("double").alias("settled_volume"),
        F.round(F.col("_fees"), 2).cast("double").alias("fees"),
        (F.col("_volume") - F.round(F.col("_fees"), 2)).cast("double").alias("net_after_fees"),
    )

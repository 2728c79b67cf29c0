"""Transactions checked against what their merchant was when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import TS
from tidemark.operators.as_of import ALWAYS, version_in_effect
from tidemark.operators.upsert import live_rows

ACTIVE = "ACTIVE"


def made_while_inactive(ledger: DataFrame, history: DataFrame, merchants: DataFrame) -> DataFrame:
    """Live transactions made before their merchant existed, or while it was deleted or not active.

    ``history`` holds the merchants' versions and ``merchants`` their current
    rows.  A merchant's first known status also applies before it, but not a
    deletion.  Later changes of a merchant don't affect earlier transactions.
    """
    since = merchants.select("merchant_id", F.col("created_at").alias("since"))
    first = F.row_number().over(Window.partitionBy("merchant_id").orderBy(F.col(TS).asc_nulls_first())) == 1
    found = history.withColumn("first", first).join(since, "merchant_id")

    def version(at, deleted):
        return F.struct(at.alias("_made"), F.struct("status", deleted.alias("is_deleted"), "since").alias("version"))

    own = version(F.coalesce(TS, F.lit(ALWAYS)), F.col("is_deleted"))
    earlier = F.when(F.col("first") & F.col(TS).isNotNull(), version(F.lit(ALWAYS), F.lit(False)))
    versions = found.select("merchant_id", F.inline(F.array_compact(F.array(own, earlier))))

    made = live_rows(ledger).select(
        "transaction_id", "merchant_id", "created_at", "amount", "currency", "status", F.unix_millis("created_at").alias("_made"))
    status = F.col("version.status")
    reason = (F.when(F.col("created_at") < F.col("version.since"), "BEFORE_MERCHANT")
              .when(F.col("version.is_deleted"), "DELETED").when(status != ACTIVE, "NOT_ACTIVE"))
    return version_in_effect(made, versions, "merchant_id", "_made").filter("version IS NOT NULL").select(
        *made.columns[:-1], reason.alias("reason"), status.alias("merchant_status")).filter("reason IS NOT NULL")

"""Queries answered from the landed tables in one lazy plan, without writes.

Each function takes a Spark session and the folder holding the landed
Parquet tables (``change_messages``, ``merchants``, ``accounts``) and returns
a DataFrame.  Results equal what the written pipeline tables give, because
the ledger depends only on the set of records, not on how they were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.ledger import ACCOUNTS, LEDGER_COLUMNS, MERCHANTS, TRANSACTIONS
from tidemark.operators.activity import made_while_inactive
from tidemark.operators.balances import pending_balances
from tidemark.operators.changes import conform, inspect_raw_log, raw_log
from tidemark.operators.fees import fee_intervals, fee_revenue
from tidemark.operators.history import settlement_journal as journal_of, version_history
from tidemark.operators.joins import join_dimension_keys
from tidemark.operators.profiling import (
    capture_lag,
    delivery_quality,
    image_fields,
    late_changes,
    operation_counts,
    recovered_rejections,
    redeliveries,
    refund_latency,
    rejections_by_day,
    shape_census,
    stale_rows,
    timestamp_ties,
)
from tidemark.operators.quality import REASON, constraint_report as constraints_broken, table_audit, valid_changes
from tidemark.operators.reconcile import reconcile
from tidemark.operators.summary import business_date, daily_summary
from tidemark.operators.upsert import live_rows, merge_upsert, table_preview, tombstones
from tidemark.plans.changefeed import (
    all_records,
    conformed_changes as conformed_of,
    ledger_of,
    raw_changes,
    read_table,
    split_records,
    state_of,
    tagged_changes,
    topic_records,
    valid_of,
)

SPLIT_AT = "2026-04-16T00:00:00Z"


def envelope_shape_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic by envelope shape: wrapped, bare, tombstone, malformed."""
    return shape_census(all_records(spark, tables_dir))


def change_operation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per topic, UTC capture day and operation."""
    return operation_counts(all_records(spark, tables_dir))


def redelivered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records delivered more than once at different offsets."""
    return redeliveries(all_records(spark, tables_dir))


def merchant_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current merchant state folded from the merchant change topic."""
    return state_of(topic_records(spark, tables_dir, MERCHANTS), MERCHANTS)


def account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current account state folded from the account change topic."""
    return state_of(topic_records(spark, tables_dir, ACCOUNTS), ACCOUNTS)


def bronze_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation, after-image id, amount, status and arrival date per raw-log row."""
    raw = raw_changes(topic_records(spark, tables_dir))
    print(raw.schema.treeString())
    return inspect_raw_log(raw, TRANSACTIONS)


def conformed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed transaction row per raw-log record."""
    return conformed_of(topic_records(spark, tables_dir))


def change_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed changes tagged with the first rule they fail, or NULL."""
    return tagged_changes(topic_records(spark, tables_dir))


def latest_valid_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid change per transaction."""
    return ledger_of(topic_records(spark, tables_dir))


def net_revenue_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per merchant, UTC day and currency, in one plan without writes.

    Records → raw log → conformed → validated → newest per key → live rows
    → daily groups.
    """
    return daily_summary(ledger_of(topic_records(spark, tables_dir)))


def live_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that are not soft-deleted."""
    return live_rows(ledger_of(topic_records(spark, tables_dir)))


def ledger_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose newest valid change is a delete."""
    return tombstones(ledger_of(topic_records(spark, tables_dir)))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed changes breaking each ledger write constraint."""
    return constraints_broken(conformed_of(topic_records(spark, tables_dir)), TRANSACTIONS.constraints)


def timestamp_tie_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose valid changes share a capture millisecond."""
    valid = valid_changes(tagged_changes(topic_records(spark, tables_dir)))
    return timestamp_ties(valid, TRANSACTIONS.key)


def late_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes that arrived after a newer change to the same transaction."""
    valid = valid_changes(tagged_changes(topic_records(spark, tables_dir)))
    return late_changes(valid, TRANSACTIONS.key)


def stale_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows held back because a newer change was rejected."""
    records = topic_records(spark, tables_dir)
    return stale_rows(ledger_of(records), tagged_changes(records), TRANSACTIONS.key)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per UTC capture day and reason."""
    rejected = tagged_changes(topic_records(spark, tables_dir)).filter(F.col(REASON).isNotNull())
    return rejections_by_day(rejected)


def layer_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` ledger rows with the smallest transaction ids (a top-k).

    The same operator previews quarantine by ``(source_partition,
    source_offset)`` and Gold by its three keys.
    """
    return table_preview(ledger_of(topic_records(spark, tables_dir)), [TRANSACTIONS.key], n)


def ledger_merge(spark: SparkSession, tables_dir: str, at: str = SPLIT_AT) -> DataFrame:
    """Merges the newest valid changes after ``at`` into the ledger before it."""
    early, late = split_records(topic_records(spark, tables_dir), at)
    return merge_upsert(ledger_of(early), ledger_of(late), TRANSACTIONS.key, LEDGER_COLUMNS)


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live transactions whose merchant is not in the merchant table."""
    live = live_rows(ledger_of(topic_records(spark, tables_dir)))
    merchants = read_table(spark, tables_dir, "merchants").select("merchant_id")
    return join_dimension_keys(live.filter(F.col("merchant_id").isNotNull()), merchants, "merchant_id", "left_anti")


def source_contract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source tables checked against keys, required columns, references and fees."""
    merchants = read_table(spark, tables_dir, "merchants")
    accounts = read_table(spark, tables_dir, "accounts")
    live = live_rows(ledger_of(topic_records(spark, tables_dir)))
    m = table_audit(
        merchants,
        "merchants",
        "merchant_id",
        ["name", "fee_percentage", "status", "created_at", "updated_at"],
        extra={"fee_non_negative": F.col("fee_percentage") < 0},
    )
    a = table_audit(
        accounts,
        "accounts",
        "account_id",
        ["merchant_id", "currency", "created_at"],
        references={"merchant_exists": ("merchant_id", merchants, "merchant_id")},
    )
    t = table_audit(
        live,
        "transactions",
        None,
        ["merchant_id", "currency", "status", "created_at", "updated_at"],
        references={"merchant_exists": ("merchant_id", merchants, "merchant_id")},
    )
    return m.unionByName(a).unionByName(t)


def refresh_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of reconciliation counts for a full refresh.

    Two passes over the records: one aggregate over the tagged changes
    (records, valid, each reason) and one over the ledger (rows, deletes,
    and the Gold totals, which are functions of the live rows: the number of
    distinct groups, their transactions and net revenue).  A pivot over the
    fixed metric names turns the two rows into one.
    """
    records = topic_records(spark, tables_dir)
    reason = F.col(REASON)
    layer_counts = tagged_changes(records).agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(reason.isNull()).alias("valid_changes"),
        F.count_if(reason == "NULL_TRANSACTION_ID").alias("null_transaction_id"),
        F.count_if(reason == "INVALID_AMOUNT").alias("invalid_amount"),
        F.count_if(reason == "INVALID_STATUS").alias("invalid_status"),
    )
    ledger = business_date(ledger_of(records))
    live = ~F.col("is_deleted").eqNullSafe(True)
    status, amount = F.col("status"), F.col("amount")
    signed = F.when(status == "SETTLED", amount).when(status == "REFUNDED", -amount)
    ledger_counts = ledger.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(F.col("is_deleted").eqNullSafe(True)).alias("deleted_rows"),
        F.count_distinct(F.when(live, F.struct("merchant_id", "transaction_date", "currency"))).alias("gold_rows"),
        F.count_if(live).alias("gold_transactions"),
        F.coalesce(F.sum(F.when(live, signed)), F.lit(0).cast("decimal(18,2)")).alias("net_revenue"),
    )
    names = [
        "raw_records", "valid_changes", "null_transaction_id", "invalid_amount", "invalid_status",
        "ledger_rows", "deleted_rows", "gold_rows", "gold_transactions", "net_revenue",
    ]

    def melt(df: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS DECIMAL(38,2))" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (metric, value)")

    wide = melt(layer_counts).unionByName(melt(ledger_counts)).groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(
        *[F.col(n).cast("bigint").alias(n) for n in names[:-1]],
        F.col("net_revenue").cast("double").alias("net_revenue"),
    )


def change_capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture-to-broker delay per topic and broker day (count, p50, p95, max)."""
    return capture_lag(all_records(spark, tables_dir))


def quarantine_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected transaction changes that a newer valid change has since superseded."""
    records = topic_records(spark, tables_dir)
    return recovered_rejections(ledger_of(records), tagged_changes(records), TRANSACTIONS.key)


def merchant_fee_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled volume, fees at the rate in effect, and net after fees per merchant and day."""
    merchant_changes = conform(raw_log(topic_records(spark, tables_dir, MERCHANTS), MERCHANTS), MERCHANTS,
                               meta=("source_partition", "source_offset"))
    return fee_revenue(ledger_of(topic_records(spark, tables_dir)), fee_intervals(merchant_changes.distinct()))


def account_currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live transactions in a currency none of their merchant's current accounts holds.

    Accounts are the account topic folded to current state, soft-deleted
    ones excluded; merchant and currency match exactly.
    """
    accounts = live_rows(state_of(topic_records(spark, tables_dir, ACCOUNTS), ACCOUNTS))
    live = live_rows(ledger_of(topic_records(spark, tables_dir)))
    held = live.filter(F.col("merchant_id").isNotNull() & F.col("currency").isNotNull())
    return join_dimension_keys(held, accounts, ["merchant_id", "currency"], "left_anti")


def refund_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from first settlement to first refund, per merchant and refund day."""
    valid = valid_changes(tagged_changes(topic_records(spark, tables_dir)))
    return refund_latency(valid, TRANSACTIONS.key)


def merchant_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's status and fee rate over time, one row per version."""
    changes = conform(raw_log(topic_records(spark, tables_dir, MERCHANTS), MERCHANTS), MERCHANTS,
                      meta=("source_partition", "source_offset"))
    return version_history(changes, MERCHANTS.key, ["status", "fee_percentage"])


def inactive_merchant_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live transactions made before their merchant existed, or while it was deleted or not active."""
    return made_while_inactive(ledger_of(topic_records(spark, tables_dir)), merchant_status_history(spark, tables_dir),
                               merchant_state(spark, tables_dir))


def settlement_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and refunds booked on the day each was captured, per merchant and currency."""
    return journal_of(valid_of(topic_records(spark, tables_dir)), TRANSACTIONS.key)


def pending_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money still pending at the end of each day, per merchant and currency."""
    return pending_balances(valid_of(topic_records(spark, tables_dir)), TRANSACTIONS.key)


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants and accounts rebuilt from their changes against the source's exports."""
    compared = [reconcile(state_of(topic_records(spark, tables_dir, spec), spec), read_table(spark, tables_dir, spec.name), spec)
                for spec in (MERCHANTS, ACCOUNTS)]
    return compared[0].union(compared[1])


def delivery_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, re-deliveries, malformed and tombstone shares per topic and broker day."""
    return delivery_quality(all_records(spark, tables_dir))


def image_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the captured rows carry, and since when."""
    return image_fields(all_records(spark, tables_dir), (TRANSACTIONS, MERCHANTS, ACCOUNTS))

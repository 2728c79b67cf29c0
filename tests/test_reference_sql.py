"""Every query with reference SQL returns the same rows as the SQL states."""

from __future__ import annotations

import pytest

from data_dirs import tables_dir
from rows import assert_same_rows
from tidemark.plans import reference_sql as R
from tidemark.plans import reports, runs

CASES = {
    "conformed_changes": (reports.conformed_changes, R.CONFORMED_CHANGES_SQL),
    "change_rejections": (reports.change_rejections, R.CHANGE_REJECTIONS_SQL),
    "latest_valid_change": (reports.latest_valid_change, R.LEDGER_SQL),
    "ledger_merge": (reports.ledger_merge, R.LEDGER_SQL),
    "live_ledger": (reports.live_ledger, R.LIVE_LEDGER_SQL),
    "ledger_tombstones": (reports.ledger_tombstones, R.TOMBSTONES_SQL),
    "layer_preview": (reports.layer_preview, R.LEDGER_PREVIEW_SQL),
    "net_revenue_slice": (reports.net_revenue_slice, R.DAILY_SUMMARY_SQL),
    "constraint_report": (reports.constraint_report, R.CONSTRAINT_VIOLATIONS_SQL),
    "rejection_summary": (reports.rejection_summary, R.REJECTIONS_BY_DAY_SQL),
    "timestamp_tie_keys": (reports.timestamp_tie_keys, R.TIMESTAMP_TIES_SQL),
    "late_changes_report": (reports.late_changes_report, R.LATE_CHANGES_SQL),
    "stale_ledger_rows": (reports.stale_ledger_rows, R.STALE_LEDGER_ROWS_SQL),
    "refresh_metrics": (reports.refresh_metrics, R.REFRESH_METRICS_SQL),
    "bronze_verify": (reports.bronze_verify, R.BRONZE_INSPECT_SQL),
    "envelope_shape_census": (reports.envelope_shape_census, R.ENVELOPE_SHAPES_SQL),
    "change_operation_counts": (reports.change_operation_counts, R.OPERATION_COUNTS_SQL),
    "redelivered_changes": (reports.redelivered_changes, R.REDELIVERIES_SQL),
    "merchant_state": (reports.merchant_state, R.MERCHANT_STATE_SQL),
    "account_state": (reports.account_state, R.ACCOUNT_STATE_SQL),
    "orphan_transactions": (reports.orphan_transactions, R.ORPHAN_TRANSACTIONS_SQL),
    "source_contract_audit": (reports.source_contract_audit, R.SOURCE_AUDIT_SQL),
    "silver_upsert": (runs.silver_upsert, R.LEDGER_SQL),
    "quarantine_append": (runs.quarantine_append, R.QUARANTINE_SQL),
    "gold_daily_summary": (runs.gold_daily_summary, R.DAILY_SUMMARY_SQL),
    "gold_date_slice": (runs.gold_date_slice, R.DAILY_SUMMARY_SLICE_SQL),
    "serve_gold": (runs.serve_gold, R.DAILY_SUMMARY_SQL),
    "serve_ledger": (runs.serve_ledger, R.LEDGER_SQL),
    "refresh_crash_recovery": (runs.refresh_crash_recovery, R.QUARANTINE_SQL),
    "streaming_ledger_upsert": (runs.streaming_ledger_upsert, R.LEDGER_SQL),
    "scheduled_refresh": (runs.scheduled_refresh, R.DAILY_SUMMARY_SQL),
    "stale_file_cleanup": (runs.stale_file_cleanup, R.NO_STALE_FILES_SQL),
    "change_capture_lag": (reports.change_capture_lag, R.CAPTURE_LAG_SQL),
    "quarantine_recoveries": (reports.quarantine_recoveries, R.QUARANTINE_RECOVERIES_SQL),
    "merchant_fee_revenue": (reports.merchant_fee_revenue, R.MERCHANT_FEE_REVENUE_SQL),
    "account_currency_mismatch": (reports.account_currency_mismatch, R.ACCOUNT_CURRENCY_MISMATCH_SQL),
    "refund_latency": (reports.refund_latency_report, R.REFUND_LATENCY_SQL),
    "merchant_status_history": (reports.merchant_status_history, R.MERCHANT_STATUS_HISTORY_SQL),
    "settlement_journal": (reports.settlement_journal, R.SETTLEMENT_JOURNAL_SQL),
    "source_reconciliation": (reports.source_reconciliation, R.SOURCE_RECONCILIATION_SQL),
    "delivery_quality_daily": (reports.delivery_quality_daily, R.DELIVERY_QUALITY_SQL),
    "captured_tables_refresh": (runs.captured_tables_refresh, R.CAPTURED_TABLES_SQL),
    "rule_change_reprocess": (runs.rule_change_reprocess, R.NULL_MERCHANT_EFFECTS_SQL),
    "inactive_merchant_transactions": (reports.inactive_merchant_transactions, R.INACTIVE_MERCHANT_SQL),
    "ledger_version_diff": (runs.ledger_version_diff, R.VERSION_DIFF_SQL),
    "transaction_lifecycle": (runs.transaction_lifecycle, R.LIFECYCLE_SQL),
    "ledger_added_column": (runs.ledger_added_column, R.LEDGER_WITH_MEMO_SQL),
    "pending_balance_daily": (reports.pending_balance_daily, R.PENDING_BALANCE_SQL),
    "image_schema_drift": (reports.image_schema_drift, R.IMAGE_SCHEMA_DRIFT_SQL),
}

SLOW = {"late_change_replay"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    d = tables_dir(scale)
    assert_same_rows(query(spark, d), sql, d)


def test_late_change_replay_matches_ledger(spark):
    d = tables_dir("sf0.001")
    assert_same_rows(runs.late_change_replay(spark, d), R.LEDGER_SQL, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_log_matches_reference_sql(spark, scale):
    """raw_json is compared only where the bytes are valid UTF-8 (SQL cannot decode the rest)."""
    d = tables_dir(scale)
    raw = runs.bronze_ingest(spark, d)
    assert_same_rows(raw, R.RAW_LOG_SQL, d, drop=("raw_json",))
    valid = raw.filter("NOT contains(raw_json, '\ufffd')").select("source_partition", "source_offset", "raw_json")
    sql = f"SELECT source_partition, source_offset, raw_json FROM ({R.RAW_LOG_SQL}) WHERE raw_json IS NOT NULL"
    assert_same_rows(valid, sql, d)


def test_backfill_completes_a_stream_that_started_late(spark):
    d = tables_dir("odd")
    assert_same_rows(runs.raw_log_backfill(spark, d), R.RAW_LOG_BACKFILL_SQL, d, drop=("raw_json",))

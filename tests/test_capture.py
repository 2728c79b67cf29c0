"""Strict envelopes, several captured tables in one lakehouse, and backfills."""

from __future__ import annotations

import json

import pytest

from feed import change, edge_case_records, envelope, image, record, records_df
from test_plans import formatted
from tidemark.ledger import ACCOUNTS, MERCHANTS, NULL_MERCHANT_RULE, TRANSACTIONS, with_rules
from tidemark.operators.changes import raw_log
from tidemark.operators.fees import fee_intervals, fee_revenue
from tidemark.operators.profiling import late_changes, recovered_rejections, shape_census, stale_rows
from tidemark.plans.changefeed import conformed_changes, ledger_of
from tidemark.plans.jobs import ingest_raw_log, read_ledger, read_quarantine, read_raw_log, run_ledger
from tidemark.plans.layout import Lakehouse
from tidemark.sources.broker import stream_records
from tidemark.streaming.ingest import start_ingest
from tidemark.streaming.refresh import refresh

GOOD = envelope("c", 5, image("t1", 2.5, "SETTLED"), wrapped=False)


@pytest.mark.parametrize("text", [GOOD + " trailing{", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "] x", "[" + GOOD + "]", GOOD[:-1]])
def test_text_that_is_not_one_object_is_malformed(spark, text):
    records = records_df(spark, [record(1, text)])
    row = raw_log(records, TRANSACTIONS).first()
    assert row["raw_json"] == text
    assert [row[c] for c in ("cdc_operation", "source_ts_ms", "before_image", "after_image")] == [None] * 4
    assert [r["shape"] for r in shape_census(records).collect()] == ["malformed"]


def test_members_of_the_wrong_type_are_null(spark):
    img = image(123, "2.5", "SETTLED", merchant={"x": 1})
    text = json.dumps({"op": 7, "ts_ms": "5", "before": [1], "after": img})
    row = raw_log(records_df(spark, [record(1, text), record(2, GOOD)]), TRANSACTIONS).orderBy("source_offset").collect()
    after = row[0]["after_image"]
    assert (after["transaction_id"], after["merchant_id"], after["amount"], after["status"]) == (None, None, None, "SETTLED")
    assert (row[0]["cdc_operation"], row[0]["source_ts_ms"], row[0]["before_image"]) == (None, None, None)
    assert row[1]["after_image"]["transaction_id"] == "t1" and row[1]["cdc_operation"] == "c"


def table_change(offset, spec, **values):
    return record(offset, json.dumps({"op": "c", "ts_ms": offset, "before": None, "after": values}), topic=spec.topic)


def test_three_tables_refresh_side_by_side(spark, tmp_path):
    feed = edge_case_records() + [
        table_change(1, MERCHANTS, merchant_id="m1", name="One", fee_percentage=0.02, status="ACTIVE"),
        table_change(2, MERCHANTS, merchant_id="m1", name="One", fee_percentage=0.03, status="ACTIVE"),
        table_change(1, ACCOUNTS, account_id="a1", merchant_id="m1", currency="USD"),
    ]
    records_df(spark, feed).write.parquet(str(tmp_path / "landing"))
    counts = {}
    for spec in (TRANSACTIONS, MERCHANTS, ACCOUNTS):
        lake = Lakehouse(str(tmp_path / "lake"), spec)
        start_ingest(stream_records(spark, str(tmp_path / "landing")), lake, {"availableNow": True}).awaitTermination()
        run = refresh(spark, lake)
        assert (run.gold_version is not None) == (spec is TRANSACTIONS)
        counts[spec.name] = (read_raw_log(spark, lake).count(), read_ledger(spark, lake).count())
    assert counts == {"transactions": (25, 12), "merchants": (2, 1), "accounts": (1, 1)}
    merchant = read_ledger(spark, Lakehouse(str(tmp_path / "lake"), MERCHANTS)).first()
    assert str(merchant["fee_percentage"]) == "0.0300"


def test_null_merchant_rule_can_be_switched_on(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"), with_rules(TRANSACTIONS, NULL_MERCHANT_RULE))
    feed = [change(1, "c", 1, "a", 1.0, "SETTLED", merchant=None), change(2, "c", 1, "b", 1.0, "SETTLED")]
    ingest_raw_log(spark, lake, records_df(spark, feed))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    assert [r["transaction_id"] for r in read_ledger(spark, lake).collect()] == ["b"]
    assert [r["rejection_reason"] for r in read_quarantine(spark, lake).collect()] == ["NULL_MERCHANT_ID"]


def test_backfill_beside_the_stream_is_visible(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    feed = edge_case_records()
    records_df(spark, feed[:12]).write.parquet(str(tmp_path / "landing"))
    start_ingest(stream_records(spark, str(tmp_path / "landing")), lake, {"availableNow": True}).awaitTermination()
    ingest_raw_log(spark, lake, records_df(spark, feed))
    assert read_raw_log(spark, lake).count() == 25


def test_rerun_without_newer_changes_writes_no_version(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    ingest_raw_log(spark, lake, records_df(spark, edge_case_records()))
    assert run_ledger(spark, lake, read_raw_log(spark, lake)).version == 0
    assert run_ledger(spark, lake, read_raw_log(spark, lake)) is None
    late = [change(90, "c", 1, "late key", 1.0, "SETTLED")]
    ingest_raw_log(spark, lake, records_df(spark, late))
    assert run_ledger(spark, lake, read_raw_log(spark, lake)).metrics["numInserted"] == "1"


def test_late_changes_split_a_hot_key(spark):
    feed = [change(i, "u", 1000 - i if i % 3 else 2000 + i, "hot", 1.0, "SETTLED") for i in range(1, 60)]
    changes = conformed_changes(records_df(spark, feed))
    whole = sorted(late_changes(changes, "transaction_id").collect())
    assert whole and sorted(late_changes(changes, "transaction_id", rows_per_chunk=7).collect()) == whole
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted(late_changes(changes, "transaction_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any("hashpartitioning(transaction_id" in line and "_chunk" in line for line in plan.splitlines())


def test_rejections_meet_the_ledger_without_a_broadcast(spark):
    ledger = spark.createDataFrame([("a", 5, 5), ("b", 1, 1)], "transaction_id string, source_ts_ms long, source_offset long")
    tagged = spark.createDataFrame([("a", 4, 4, "r"), ("b", 2, 2, "r"), ("a", 5, 5, None)],
                                   "transaction_id string, source_ts_ms long, source_offset long, rejection_reason string")
    recovered, stale = recovered_rejections(ledger, tagged, "transaction_id"), stale_rows(ledger, tagged, "transaction_id")
    assert [r["rejected_offset"] for r in recovered.collect()] == [4] and [r["ledger_offset"] for r in stale.collect()] == [1]
    assert "Broadcast" not in formatted(recovered) + formatted(stale)


def test_fee_revenue_accounts_for_all_settled_volume(spark):
    feed = [
        change(1, "c", 1, "a", 10.0, "SETTLED"),
        change(2, "c", 1, "b", 20.0, "SETTLED", merchant=None),
        change(3, "c", 1, "c", 40.0, "SETTLED", created="not a time"),
    ]
    fees = spark.createDataFrame([("m1", 1, 1, 0.1)], "merchant_id string, source_ts_ms long, source_offset long, fee_percentage double")
    out = fee_revenue(ledger_of(records_df(spark, feed)), fee_intervals(fees)).collect()
    assert sum(r["settled_volume"] for r in out) == 70.0
    assert sum(r["unpriced_transactions"] for r in out) == 2

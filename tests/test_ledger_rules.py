"""Ordering, validation and merge rules on a hand-built change feed."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feed import change, edge_case_records, record, records_df
from tidemark.ledger import LEDGER_COLUMNS, TRANSACTIONS
from tidemark.operators.summary import daily_summary
from tidemark.operators.upsert import latest_per_key, merge_upsert, table_preview
from tidemark.plans.changefeed import conformed_changes, ledger_of, tagged_changes


@pytest.fixture(scope="module")
def edge(spark):
    return records_df(spark, edge_case_records())


def by_key(df, key="transaction_id"):
    return {r[key]: r for r in df.collect()}


def test_ledger_keeps_newest_valid_change(edge):
    ledger = by_key(ledger_of(edge))
    assert sorted(ledger) == sorted(["t1", "t2", "t3", "t4", "t7", "t8", "t9", "t10", "t11", "t12", "t13", "t15"])
    assert ledger["t2"]["status"] == "SETTLED" and ledger["t2"]["source_offset"] == 3
    assert ledger["t3"]["status"] == "REFUNDED"
    assert ledger["t4"]["is_deleted"] and ledger["t4"]["amount"] == Decimal("60.00")
    assert ledger["t7"]["amount"] == Decimal("1.01")
    assert ledger["t8"]["status"] == "PENDING" and not ledger["t8"]["is_deleted"]
    assert ledger["t9"]["status"] is None
    assert ledger["t10"]["source_offset"] == 18
    assert ledger["t11"]["is_deleted"]
    assert ledger["t12"]["merchant_id"] is None
    assert ledger["t15"]["source_offset"] == 25 and ledger["t15"]["status"] == "SETTLED"


def test_rejection_reasons_first_rule_wins(edge):
    tagged = {r["source_offset"]: r["rejection_reason"] for r in tagged_changes(edge).collect()}
    assert {o: r for o, r in tagged.items() if r} == {
        8: "INVALID_AMOUNT",
        9: "INVALID_AMOUNT",
        12: "INVALID_STATUS",
        13: "INVALID_STATUS",
        15: "NULL_TRANSACTION_ID",
        16: "NULL_TRANSACTION_ID",
        23: "INVALID_AMOUNT",
    }
    assert len(tagged) == 25


def test_timestamps_parse_to_utc_and_bad_ones_are_null(spark):
    rows = [
        change(1, "c", 1, "a", 1.0, "SETTLED", created="2026-01-01T23:30:00-02:00"),
        change(2, "c", 1, "b", 1.0, "SETTLED", created="2026-04-31T10:15:00Z"),
        change(3, "c", 1, "c", 1.0, "SETTLED", created="2026-04-10 10:15:00"),
        change(4, "c", 1, "d", 1.0, "SETTLED", created=""),
        change(5, "c", 1, "e", 1.0, "SETTLED", created="2026-04-10T10:15:00.5Z"),
    ]
    got = by_key(conformed_changes(records_df(spark, rows)))
    assert got["a"]["created_at"] == dt.datetime(2026, 1, 2, 1, 30)
    assert got["b"]["created_at"] is None
    assert got["c"]["created_at"] is None
    assert got["d"]["created_at"] is None
    assert got["e"]["created_at"] == dt.datetime(2026, 4, 10, 10, 15, 0, 500000)


def test_amount_rounds_half_up_from_shortest_text(spark):
    amounts = {"a": 1.005, "b": 2.675, "c": 0.005, "d": 0.004, "e": 1e17, "f": 12.3456}
    rows = [change(i, "c", 1, k, v, "SETTLED") for i, (k, v) in enumerate(amounts.items())]
    got = {k: r["amount"] for k, r in by_key(conformed_changes(records_df(spark, rows))).items()}
    assert got == {"a": Decimal("1.01"), "b": Decimal("2.68"), "c": Decimal("0.01"), "d": Decimal("0.00"),
                   "e": None, "f": Decimal("12.35")}


def test_quoted_number_and_malformed_values_give_null_fields(spark):
    # Deliberately corrupted messages, made up for this test.
    rows = [
        record(1, '{"op":"c","ts_ms":"5","after":{"transaction_id":"q","amount":"12.5","status":"SETTLED"}}', key="q"),
        record(2, "[]", key="x"),
        record(3, "", key="y"),
        record(4, None, key="z"),
        record(5, b"\xff\xfe junk", key="w"),
        record(6, '{"before":null,"after":{"transaction_id":"tr', key="v"),
    ]
    got = {r["source_offset"]: r for r in conformed_changes(records_df(spark, rows)).collect()}
    assert got[1]["transaction_id"] == "q" and got[1]["source_ts_ms"] is None and got[1]["amount"] is None
    for o in (2, 3, 4, 5, 6):
        assert got[o]["transaction_id"] is None and got[o]["cdc_operation"] is None
    assert not any(r["is_deleted"] for r in got.values())


def test_field_wise_fallback_to_before_image(spark):
    # A made-up update whose after image lost its amount.
    value = '{"op":"u","ts_ms":9,"before":{"transaction_id":"k","amount":5.0,"status":"SETTLED"},' \
            '"after":{"transaction_id":"k","amount":null,"status":"REFUNDED"}}'
    got = by_key(conformed_changes(records_df(spark, [record(1, value, key="k")])))
    assert got["k"]["amount"] == Decimal("5.00") and got["k"]["status"] == "REFUNDED"


def test_gold_from_edge_cases(edge):
    gold = {(r["merchant_id"], str(r["transaction_date"])): r for r in daily_summary(ledger_of(edge)).collect()}
    assert set(gold) == {("m1", "2026-01-01"), ("m1", "2026-01-02"), (None, "2026-01-01")}
    day1 = gold[("m1", "2026-01-01")]
    assert (day1["total_transactions"], day1["settled_count"], day1["refunded_count"]) == (8, 5, 1)
    assert (day1["total_settled_volume"], day1["total_refunded_volume"], day1["net_revenue"]) == (206.01, 25.0, 181.01)
    assert gold[("m1", "2026-01-02")]["net_revenue"] == 20.0
    assert gold[(None, "2026-01-01")]["net_revenue"] == 3.0


def test_valid_and_rejected_make_up_the_input(edge):
    tagged = tagged_changes(edge)
    valid = tagged.filter(F.col("rejection_reason").isNull()).count()
    rejected = tagged.filter(F.col("rejection_reason").isNotNull()).count()
    assert valid + rejected == tagged.count() == 25


def test_copies_do_not_change_the_ledger(spark, edge):
    copies = records_df(spark, edge_case_records() + edge_case_records()[:10])
    assert sorted(ledger_of(copies).drop("ingested_at").collect()) == sorted(ledger_of(edge).drop("ingested_at").collect())
    assert conformed_changes(copies).count() == 25


@pytest.mark.parametrize("seed,broadcast_source", [(1, False), (2, True), (3, False), (4, True)])
def test_any_batching_order_and_replay_converges(spark, edge, seed, broadcast_source):
    """Merging random batches in random order, with replays, equals the one-shot fold."""
    rows = edge_case_records()
    rng = random.Random(seed)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    batches = batches + [batches[rng.randrange(len(batches))]]
    clock = F.lit(dt.datetime(2026, 4, 1)).cast("timestamp")
    ledger = None
    for b in batches:
        latest = ledger_of(records_df(spark, b), clock)
        ledger = latest if ledger is None else merge_upsert(
            ledger, latest, TRANSACTIONS.key, LEDGER_COLUMNS, broadcast_source=broadcast_source
        )
        ledger = spark.createDataFrame(ledger.collect(), ledger.schema)
    expected = ledger_of(edge, clock)
    assert sorted(ledger.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("broadcast_source", [False, True])
def test_merge_takes_whole_rows_and_keeps_target_only_keys(spark, broadcast_source):
    schema = "transaction_id string, source_ts_ms bigint, source_offset bigint, status string, amount int"
    target = spark.createDataFrame([("a", 10, 1, "SETTLED", 5), ("b", 10, 1, "PENDING", 7), ("c", None, 4, "X", 1)], schema)
    source = spark.createDataFrame([("a", 9, 9, None, 6), ("b", 10, 2, None, 8), ("c", 1, 1, "Y", 2), ("d", 1, 1, "Z", 3)],
                                   schema)
    got = by_key(merge_upsert(target, source, "transaction_id", broadcast_source=broadcast_source))
    assert got["a"]["status"] == "SETTLED" and got["a"]["amount"] == 5
    assert got["b"]["status"] is None and got["b"]["amount"] == 8
    assert got["c"]["status"] == "Y"
    assert got["d"]["status"] == "Z"


def test_latest_per_key_ties_broken_by_offset(spark):
    df = spark.createDataFrame(
        [("k", 5, 1, 0, "first"), ("k", 5, 2, 0, "second"), ("k", None, 9, 0, "null ts"), (None, 9, 9, 0, "no key")],
        "k string, source_ts_ms bigint, source_offset bigint, source_partition int, v string",
    )
    got = latest_per_key(df, "k").collect()
    assert [r["v"] for r in got] == ["second"]


def test_preview_orders_by_keys_with_nulls_first(spark, edge):
    gold = daily_summary(ledger_of(edge))
    got = [(r["merchant_id"], str(r["transaction_date"])) for r in table_preview(
        gold, ["merchant_id", "transaction_date", "currency"], 2).collect()]
    assert got == [(None, "2026-01-01"), ("m1", "2026-01-01")]
    quarantine = tagged_changes(edge).filter("rejection_reason IS NOT NULL")
    assert [r["source_offset"] for r in table_preview(quarantine, ["source_partition", "source_offset"], 3).collect()] == [8, 9, 12]


def test_whole_image_keeps_an_update_to_null(spark):
    # A made-up update that clears the status.
    value = '{"op":"u","ts_ms":9,"before":{"transaction_id":"k","amount":5.0,"status":"SETTLED"},' \
            '"after":{"transaction_id":"k","amount":5.0,"status":null}}'
    from tidemark.operators.changes import conform, raw_log

    raw = raw_log(records_df(spark, [record(1, value, key="k")]), TRANSACTIONS)
    assert conform(raw, TRANSACTIONS).first()["status"] == "SETTLED"
    assert conform(raw, TRANSACTIONS, whole_image=True).first()["status"] is None
    deleted = raw_log(records_df(spark, [change(2, "d", 9, "k", 5.0, "SETTLED")]), TRANSACTIONS)
    assert conform(deleted, TRANSACTIONS, whole_image=True).first()["amount"] == Decimal("5.00")


def test_null_merchant_rule_is_opt_in(spark):
    from tidemark.ledger import NULL_MERCHANT_RULE, with_rules
    from tidemark.operators.changes import conform, raw_log
    from tidemark.operators.quality import tag_rejections

    rows = [change(1, "c", 1, "a", 5.0, "SETTLED", merchant=None), change(2, "c", 1, "b", -1.0, "SETTLED", merchant=None)]
    conformed = conform(raw_log(records_df(spark, rows), TRANSACTIONS), TRANSACTIONS)
    default = {r["transaction_id"]: r["rejection_reason"] for r in tag_rejections(conformed, TRANSACTIONS).collect()}
    strict_spec = with_rules(TRANSACTIONS, NULL_MERCHANT_RULE)
    strict = {r["transaction_id"]: r["rejection_reason"] for r in tag_rejections(conformed, strict_spec).collect()}
    assert default == {"a": None, "b": "INVALID_AMOUNT"}
    assert strict == {"a": "NULL_MERCHANT_ID", "b": "INVALID_AMOUNT"}

"""Builds small broker-record DataFrames for tests.

All records here are made up for the tests: ids, merchants and amounts are
invented to hit one rule or ordering case each.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.ledger import TRANSACTIONS
from tidemark.sources.broker import RECORD_SCHEMA

TOPIC = TRANSACTIONS.topic
BASE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def image(tid, amount, status, merchant="m1", currency="USD", created="2026-01-01T10:00:00Z", ts_ms=0):
    updated = dt.datetime.fromtimestamp((ts_ms or 0) / 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return {
        "transaction_id": tid,
        "merchant_id": merchant,
        "amount": amount,
        "currency": currency,
        "status": status,
        "created_at": created,
        "updated_at": updated,
    }


def envelope(op, ts_ms, img, wrapped=True):
    before = img if op == "d" else None
    after = None if op == "d" else img
    env = {"before": before, "after": after, "source": {"ts_ms": ts_ms}, "op": op, "ts_ms": ts_ms, "transaction": None}
    if wrapped:
        return json.dumps({"schema": {"type": "struct", "name": "envelope"}, "payload": env})
    return json.dumps(env)


def record(offset, value, key=None, partition=0, topic=TOPIC, minutes=None):
    ts = BASE + dt.timedelta(minutes=offset if minutes is None else minutes)
    k = None if key is None else json.dumps({"transaction_id": key}).encode()
    v = None if value is None else (value if isinstance(value, bytes) else value.encode())
    return (k, v, topic, partition, offset, ts, 0)


def change(offset, op, ts_ms, tid, amount, status, wrapped=True, **kw):
    return record(offset, envelope(op, ts_ms, image(tid, amount, status, ts_ms=ts_ms, **kw), wrapped), key=tid)


def edge_case_records() -> list[tuple]:
    """One record per ordering or validation case, offsets 1 to 25."""
    return [
        change(1, "r", 1000, "t1", 150.0, "SETTLED"),
        change(2, "c", 1000, "t2", 40.0, "PENDING"),
        change(3, "u", 2000, "t2", 40.0, "SETTLED"),
        change(4, "c", 1000, "t3", 25.0, "SETTLED"),
        change(5, "u", 3000, "t3", 25.0, "REFUNDED"),
        change(6, "c", 1000, "t4", 60.0, "SETTLED"),
        change(7, "d", 4000, "t4", 60.0, "SETTLED"),
        change(8, "c", 1000, "t5", -12.5, "SETTLED"),
        change(9, "c", 1000, "t6", 0.004, "SETTLED"),
        change(10, "c", 1000, "t7", 1.005, "SETTLED"),
        change(11, "c", 1000, "t8", 10.0, "PENDING"),
        change(12, "u", 2000, "t8", 10.0, "FAILED"),
        change(13, "d", 3000, "t8", 10.0, "FAILED"),
        change(14, "c", 1000, "t9", 5.0, None),
        change(15, "c", 1000, None, -1.0, "FAILED"),
        record(16, "{bad", key="t16"),
        change(17, "c", 5000, "t10", 7.0, "PENDING"),
        change(18, "u", 5000, "t10", 7.0, "SETTLED"),
        change(19, "u", 1500, "t2", 40.0, "PENDING"),
        change(20, "d", 1000, "t11", 9.0, "SETTLED"),
        change(21, "c", 1000, "t12", 3.0, "SETTLED", merchant=None),
        change(22, "c", 1000, "t13", 20.0, "SETTLED", created="2026-01-01T23:30:00-02:00"),
        change(23, "c", 1000, "t14", 1e17, "SETTLED"),
        change(24, "c", None, "t15", 8.0, "PENDING"),
        change(25, "u", 1000, "t15", 8.0, "SETTLED", wrapped=False),
    ]


def records_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RECORD_SCHEMA)

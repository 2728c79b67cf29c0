"""Clustered storage, as-of joins, version differences and amounts over ranges of dates."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from data_dirs import tables_dir
from feed import change, records_df
from rows import assert_same_rows
from tidemark.operators.as_of import version_in_effect
from tidemark.operators.balances import pending_balances
from tidemark.operators.version_diff import version_diff
from tidemark.plans import reference_sql as R
from tidemark.plans import reports, runs
from tidemark.plans.jobs import ingest_raw_log
from tidemark.plans.layout import Lakehouse
from tidemark.streaming import lifecycle


def test_version_in_effect_matches_looking_it_up(spark):
    rng = random.Random(5)
    versions = [(k, t, f"{k}{t}") for k in "ab" for t in rng.sample(range(-50, 100), 12)]
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *range(-60, 120)])) for i in range(300)]
    found = version_in_effect(
        spark.createDataFrame(rows, "id int, k string, t long"),
        spark.createDataFrame(versions, "k string, t long, name string").select("k", "t", F.struct("name").alias("version")), "k", "t", slot=10)
    expected = {i: max(((vt, n) for vk, vt, n in versions if vk == k and vt <= t), default=(0, None))[1]
                for i, k, t in rows if k is not None and t is not None}
    assert {r.id: r.version and r.version.name for r in found.collect()} == expected


def test_pending_balances_match_looking_at_every_date(spark):
    rng, day, epoch = random.Random(3), 86_400_000, dt.date(1970, 1, 1)
    times = [None, -10**17, -719_163 * day, -719_162 * day, -1, *(rng.randrange(70 * day) for _ in range(40)), 2_932_896 * day + 5, 2_932_897 * day]
    rows = [(f"t{rng.randrange(60)}", rng.choice(["m1", "m2", None]), rng.choice(["USD", None]), rng.choice(["PENDING", "PENDING", "SETTLED", None]),
             rng.random() < 0.1, Decimal(rng.randrange(1, 900)) / 100, rng.choice([None, dt.datetime(2026, 1, rng.randrange(1, 29))]),
             rng.choice(times), n, 0) for n in range(500)]
    changes = spark.createDataFrame(rows, "transaction_id string, merchant_id string, currency string, status string, is_deleted boolean, "
                                          "amount decimal(18,2), created_at timestamp, source_ts_ms long, source_offset long, source_partition int")
    expected = {}
    for date in {r[7] // day for r in rows if r[7] is not None and -719_162 <= r[7] // day <= 2_932_896}:
        standing = {}
        for r in sorted((r for r in rows if r[7] is None or r[7] // day <= date), key=lambda r: (r[7] is not None, r[7] or 0, r[8])):
            standing[r[0]] = r
        groups = defaultdict(list)
        for r in standing.values():
            if r[3] == "PENDING" and not r[4]:
                groups[r[1], r[2]].append(r)
        for g, held in groups.items():
            expected[epoch + dt.timedelta(date), *g] = (len(held), sum(r[5] for r in held), min((r[6] for r in held if r[6]), default=None))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in pending_balances(changes, "transaction_id").collect()} == expected
    assert pending_balances(changes.limit(0), "transaction_id").isEmpty()


def test_equal_versions_have_no_difference_and_swapping_turns_it_round(spark):
    a = spark.createDataFrame([(i, i % 7, None if i % 5 else "x") for i in range(200)], "k int, v int, w string")
    b = a.filter("k != 3").withColumn("w", F.when(F.col("k") == 10, None).otherwise(F.col("w"))).union(spark.createDataFrame([(900, 1, "y")], a.schema))
    assert version_diff(a, a, "k", ["v", "w"], ["v"]).isEmpty()
    there = {r.k: (r.difference, r.changed_columns, r.old_v, r.new_v) for r in version_diff(a, b, "k", ["v", "w"], ["v"], leaves=16).collect()}
    back = {r.k: (r.difference, r.changed_columns, r.new_v, r.old_v) for r in version_diff(b, a, "k", ["v", "w"], ["v"], leaves=16).collect()}
    assert there == {3: ("REMOVED", None, 3, None), 10: ("CHANGED", ["w"], 3, 3), 900: ("ADDED", None, None, 1)}
    assert back == {3: ("ADDED", *there[3][1:]), 10: there[10], 900: ("REMOVED", *there[900][1:])}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clustered_ledger_reads_few_files_for_either_column(spark, scale):
    d = tables_dir(scale)
    found = runs.clustered_ledger(spark, d).persist()
    assert_same_rows(found.drop("data_file"), R.LEDGER_SQL, d)
    files = defaultdict(list)
    for r in found.select("data_file", "merchant_id", F.to_date("created_at")).collect():
        files[r[0]].append(r[1:])
    most = 3 * math.ceil(sum(map(len, files.values())) / len(files))
    assert 48 <= len(files) <= 64 and max(map(len, files.values())) <= most
    for column in (0, 1):
        spans = [(min(x), max(x)) for rows in files.values() if (x := [r[column] for r in rows if r[column] is not None])]
        values = {r[column] for rows in files.values() for r in rows} - {None}
        assert sum(a <= v <= b for v in values for a, b in spans) / len(values) / len(files) <= 0.25


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_amounts_are_close_to_those_of_the_sales(spark, scale):
    d = tables_dir(scale)
    sales = defaultdict(list)
    for r in reports.live_ledger(spark, d).filter("status = 'SETTLED' AND created_at IS NOT NULL").select(
            "currency", F.to_date("created_at").alias("day"), "amount", "merchant_id").collect():
        sales[r.currency, r.day].append((r.amount, r.merchant_id))
    found = {(r.currency, r.window_end): r for r in runs.rolling_amount_percentiles(spark, d).collect()}
    assert found.keys() == sales.keys() != set()
    for (currency, end), r in found.items():
        own = [s for n in range(7) for s in sales.get((currency, end - dt.timedelta(days=n)), ())]
        merchants = len({m for _, m in own} - {None})
        assert r.transactions == len(own) and abs(r.merchants - merchants) <= max(1, 0.05 * merchants)
        for share, amount in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            amounts = [a for a, _ in own]
            assert amount in amounts
            assert sum(a < amount for a in amounts) <= (share + 0.01) * len(own)
            assert sum(a <= amount for a in amounts) >= (share - 0.01) * len(own)


def test_lifecycles_emit_only_changed_transactions_and_survive_folding(spark, tmp_path, monkeypatch):
    lake = Lakehouse(str(tmp_path / "lake"))
    monkeypatch.setattr(lifecycle, "FOLD_AFTER", 2)
    batches = [
        [change(1, "c", 5000, "a", 5.0, "PENDING"), change(2, "c", 1000, "b", 7.0, "SETTLED")],
        [change(3, "u", 2000, "a", 5.0, "SETTLED"), change(4, "u", 9000, "a", 5.0, "REFUNDED")],
        [change(5, "d", 9500, "b", 7.0, "SETTLED"), change(6, "c", None, "c", 7.0, "PENDING")],
    ]
    changed = []
    for batch in batches:
        ingest_raw_log(spark, lake, records_df(spark, batch))
        query = lifecycle.start_lifecycles(spark, lake)
        query.awaitTermination()
        changed.append(sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress))
    assert changed == [2, 1, 2]
    rows = lifecycle.read_lifecycles(spark, lake)
    times = [F.unix_millis(c) for c in rows.columns[4:]]
    assert {r[0]: tuple(r[1:]) for r in rows.select(*rows.columns[:4], *times).collect()} == {
        "a": ("REFUNDED", False, 3, 2000, 5000, 2000, 9000, None),
        "b": ("SETTLED", True, 2, 1000, None, 1000, None, 9500),
        "c": ("PENDING", False, 1, None, None, None, None, None),
    }

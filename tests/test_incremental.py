"""Change feed, incremental summary, erasure and lost offsets."""

from __future__ import annotations

import json
import random
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from data_dirs import tables_dir
from feed import change, edge_case_records, envelope, image, record, records_df
from rows import assert_same_rows
from tidemark.operators.offsets import offset_runs
from tidemark.operators.summary import daily_summary
from tidemark.plans import incremental_gold, runs
from tidemark.plans import reference_sql as R
from tidemark.plans.added_columns import add_columns
from tidemark.plans.erasure import erase_deleted, read_erased_log
from tidemark.plans.incremental_gold import read_incremental_gold, update_gold
from tidemark.plans.jobs import ingest_raw_log, read_ledger, read_quarantine, read_raw_log, run_ledger
from tidemark.plans.layout import Lakehouse
from tidemark.streaming.refresh import refresh


@pytest.fixture
def lake(tmp_path):
    return Lakehouse(str(tmp_path / f"lake-{uuid.uuid4().hex[:8]}"))


def test_change_sets_match_reference_sql(spark):
    d = tables_dir("sf0.001")
    assert_same_rows(runs.ledger_change_sets(spark, d), R.CHANGE_SETS_SQL, d)


def test_incremental_gold_matches_reference_sql(spark, monkeypatch):
    monkeypatch.setattr(incremental_gold, "FOLD_AFTER", 7)
    d = tables_dir("sf0.001")
    assert_same_rows(runs.incremental_gold(spark, d), R.INCREMENTAL_GOLD_SQL, d)


def test_added_column_is_filled_once_and_old_readers_keep_working(spark, lake):
    def noted(offset, op, ts_ms, tid, **memo):
        return record(offset, envelope(op, ts_ms, image(tid, 5.0, "SETTLED") | memo), key=tid)

    def memos(table):
        return {r.transaction_id: r.memo for r in read_ledger(spark, table).collect()}

    early = [noted(1, "c", 1, "a", memo="first"), noted(2, "c", 1, "b"), noted(3, "c", 1, "c", memo=7), noted(4, "d", 1, "d", memo=" kept "),
             noted(5, "c", 1, "e", memo="old"), noted(6, "c", 1, "f", memo="stays")]
    both = json.loads(envelope("u", 2, image("e", 5.0, "SETTLED") | {"memo": None}, wrapped=False))
    early.append(record(7, json.dumps(both | {"before": image("e", 5.0, "SETTLED") | {"memo": "old"}}), key="e"))
    ingest_raw_log(spark, lake, records_df(spark, early))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    before = sorted(read_ledger(spark, lake).collect())

    memo = T.StructField("memo", T.StringType())
    wider = add_columns(spark, lake, memo)
    filled = {"a": "first", "b": None, "c": None, "d": " kept ", "e": None, "f": "stays"}
    assert memos(wider) == filled and sorted(read_ledger(spark, lake).collect()) == before
    version = wider.ledger.current_version(spark)
    assert add_columns(spark, lake, memo) == add_columns(spark, wider, memo) == wider and wider.ledger.current_version(spark) == version

    ingest_raw_log(spark, wider, records_df(spark, [noted(8, "u", 3, "a", memo="second"), noted(9, "c", 3, "g", memo="new")]))
    run_ledger(spark, wider, read_raw_log(spark, wider))
    assert memos(wider) == filled | {"a": "second", "g": "new"} and len(read_ledger(spark, lake).columns) == len(before[0])


def test_summary_follows_moves_deletes_and_replays(spark, lake):
    batches = [
        [change(1, "c", 1, "a", 5.0, "SETTLED"), change(2, "c", 1, "b", 7.0, "SETTLED", merchant="m2"), change(3, "c", 1, "c", 1.0, "PENDING")],
        [change(4, "u", 2, "a", 5.0, "SETTLED", merchant="m3"), change(5, "d", 2, "b", 7.0, "SETTLED", merchant="m2")],
        [change(4, "u", 2, "a", 5.0, "SETTLED", merchant="m3")],
        [change(6, "u", 3, "b", 9.5, "REFUNDED", merchant="m2"), change(7, "u", 0, "c", 99.0, "SETTLED")],
    ]
    for n, batch in enumerate(batches):
        ingest_raw_log(spark, lake, records_df(spark, batch))
        run_ledger(spark, lake, read_raw_log(spark, lake))
        assert (update_gold(spark, lake) is None) == (n == 2)
        found = read_incremental_gold(spark, lake).drop("changed_on")
        assert sorted(found.collect()) == sorted(daily_summary(read_ledger(spark, lake)).collect())
    assert update_gold(spark, lake) is None


def test_erasure_matches_reference_sql(spark):
    d = tables_dir("odd")
    erased = runs.deleted_data_erasure(spark, d)
    assert_same_rows(erased, R.ERASED_RAW_LOG_SQL, d, drop=("raw_json",))
    assert erased.filter("erased and raw_json is not null").isEmpty() and not erased.filter("erased").isEmpty()


def test_erasure_leaves_live_results_and_goes_on(spark, lake):
    made_up = [*edge_case_records(), record(30, '{"truncated', key="t4"), record(31, None, key="t4"), change(32, "u", 9, "t4", -1.0, "SETTLED")]
    ingest_raw_log(spark, lake, records_df(spark, made_up))
    refresh(spark, lake)
    ledger = sorted(read_ledger(spark, lake).collect())
    assert erase_deleted(spark, lake)
    assert sorted(read_ledger(spark, lake).collect()) == ledger  # tombstones included
    erased = {r.source_offset for r in read_erased_log(spark, lake).filter("erased").collect()}
    assert {6, 7, 30, 31, 32} <= erased
    assert not erased & {r.source_offset for r in read_quarantine(spark, lake).collect()}
    again = Lakehouse(f"{lake.root}/again")
    run_ledger(spark, again, read_raw_log(spark, lake))
    summaries = [sorted(daily_summary(read_ledger(spark, x)).collect(), key=str) for x in (again, lake)]
    assert summaries[0] == summaries[1] != []

    # A deleted row that comes back keeps its new data; records already held are not taken again.
    version = lake.raw_log_table.rewrites.current_version(spark)
    ingest_raw_log(spark, lake, records_df(spark, [*made_up, change(40, "c", 50_000, "t4", 8.0, "SETTLED")]))
    assert refresh(spark, lake).input_rows == 1
    assert read_erased_log(spark, lake).count() == len(made_up) + 1
    assert erase_deleted(spark, lake)
    assert lake.raw_log_table.rewrites.current_version(spark) == version
    assert read_ledger(spark, lake).filter("transaction_id = 't4'").first().amount == 8


def test_offset_runs_match_walking_the_offsets(spark):
    rng = random.Random(4)
    archive, held, expected = [], [], []
    for partition in range(3):
        offsets = sorted(rng.sample(range(400), 150))
        lost = {o for o in offsets if (o // 60) % 2 == partition % 2 or rng.random() < 0.05}
        archive += [(partition, o, o) for o in [*offsets, *offsets[:9]]]
        held += [(partition, o) for o in offsets if o not in lost] + [(partition, 1000)]
        run = None
        for o in offsets:
            if run and run[3] == (o in lost):
                run[2], run[4] = o, run[4] + 1
            else:
                run = [partition, o, o, o in lost, 1]
                expected.append(run)
    ids = spark.createDataFrame(archive, "source_partition int, source_offset long, s long").select(
        "source_partition", "source_offset", F.timestamp_seconds("s").alias("timestamp"))
    for chunk in (7, 64, 1 << 20):
        found = offset_runs(ids, spark.createDataFrame(held, "source_partition int, source_offset long"), chunk)
        rows = found.select("*", F.unix_timestamp("first_timestamp"), F.unix_timestamp("last_timestamp")).collect()
        assert sorted(list(r)[:5] for r in rows) == expected
        assert all((r[7], r[8]) == (r.first_offset, r.last_offset) for r in rows)

"""Jobs that write: ledger runs, quarantine, history, upkeep and streams."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from data_dirs import tables_dir
from feed import change, edge_case_records, records_df
from tidemark.functions.conversions import epoch_millis_date
from tidemark.ledger import LEDGER_COLUMNS
from tidemark.operators.upkeep import compact, delete_stale_files, row_checksum, stale_files
from tidemark.operators.upsert import latest_per_key
from tidemark.plans import runs
from tidemark.plans.changefeed import ledger_of, valid_of
from tidemark.plans.jobs import (
    ingest_raw_log,
    merge_batch,
    publish_gold,
    quarantine_rejects,
    read_gold,
    read_history,
    read_ledger,
    read_quarantine,
    read_raw_log,
    run_ledger,
    tag_batch,
)
from tidemark.plans.layout import Lakehouse
from tidemark.sources.broker import stream_records
from tidemark.spec import Constraint
from tidemark.streaming.ingest import start_ingest
from tidemark.streaming.refresh import refresh


@pytest.fixture
def lake(tmp_path):
    return Lakehouse(str(tmp_path / f"lake-{uuid.uuid4().hex[:8]}"))


def rows(df, drop=("ingested_at", "quarantined_at", "ingest_date")):
    return sorted(df.drop(*drop).collect())


def landed(spark, lake, rows_):
    ingest_raw_log(spark, lake, records_df(spark, rows_))
    return read_raw_log(spark, lake)


def test_ledger_run_matches_fold_and_rerun_changes_nothing(spark, lake):
    raw = landed(spark, lake, edge_case_records())
    run_ledger(spark, lake, raw)
    first = rows(read_ledger(spark, lake))
    assert first == rows(ledger_of(records_df(spark, edge_case_records())))
    assert read_quarantine(spark, lake).count() == 7
    run_ledger(spark, lake, read_raw_log(spark, lake))
    assert rows(read_ledger(spark, lake)) == first
    assert read_quarantine(spark, lake).count() == 7


def test_raw_log_ingest_skips_records_it_holds(spark, lake):
    landed(spark, lake, edge_case_records())
    ingest_raw_log(spark, lake, records_df(spark, edge_case_records() + edge_case_records()[:5]))
    raw = read_raw_log(spark, lake)
    assert raw.count() == 25
    assert raw.select("source_partition", "source_offset").distinct().count() == 25


def test_empty_and_all_invalid_batches_leave_a_readable_ledger(spark, lake):
    run_ledger(spark, lake, landed(spark, lake, [change(1, "c", 1, "x", -5.0, "SETTLED")]))
    ledger = read_ledger(spark, lake)
    assert ledger is not None and ledger.count() == 0
    assert read_quarantine(spark, lake).count() == 1


def test_run_that_fails_at_the_ledger_has_written_the_quarantine_once(spark, lake):
    raw = landed(spark, lake, edge_case_records())
    failing = replace(lake, spec=replace(lake.spec, constraints=(Constraint("stopped", "false"),)))
    with pytest.raises(PySparkException):
        run_ledger(spark, failing, raw)
    assert read_ledger(spark, lake) is None
    assert read_quarantine(spark, lake).count() == 7
    run_ledger(spark, lake, raw)
    assert read_quarantine(spark, lake).count() == 7


def test_crash_between_quarantine_and_ledger_recovers(spark, lake):
    raw = landed(spark, lake, edge_case_records())
    quarantine_rejects(spark, lake, tag_batch(raw))
    assert read_ledger(spark, lake) is None
    run_ledger(spark, lake, read_raw_log(spark, lake))
    q = read_quarantine(spark, lake)
    assert q.count() == 7 == q.select("source_partition", "source_offset").distinct().count()
    assert rows(read_ledger(spark, lake)) == rows(ledger_of(records_df(spark, edge_case_records())))


def test_constraint_violation_fails_the_write_and_keeps_the_old_version(spark, lake):
    run_ledger(spark, lake, landed(spark, lake, edge_case_records()))
    before = lake.ledger.current_version(spark)
    bad = ledger_of(records_df(spark, [change(99, "c", 1, "zz", 1.0, "SETTLED")])).withColumn(
        "amount", F.lit(0).cast("decimal(18,2)")
    )
    with pytest.raises(Exception, match="CHECK constraint violated"):
        merge_batch(spark, lake, bad.select(*LEDGER_COLUMNS))
    assert lake.ledger.current_version(spark) == before
    assert read_ledger(spark, lake).filter("transaction_id = 'zz'").count() == 0


def test_history_records_create_then_merge(spark, lake):
    recs = edge_case_records()
    ingest_raw_log(spark, lake, records_df(spark, recs[:12]))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    ingest_raw_log(spark, lake, records_df(spark, recs))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    hist = read_history(spark, lake).collect()
    assert [(h["version"], h["operation"]) for h in hist] == [(1, "MERGE"), (0, "CREATE")]
    assert hist[0]["operationMetrics"]["numOutputRows"] == str(read_ledger(spark, lake).count())
    assert int(hist[1]["operationMetrics"]["numInserted"]) == int(hist[1]["operationMetrics"]["numOutputRows"])


def test_stale_files_lists_only_superseded_versions(spark, lake):
    recs = edge_case_records()
    ingest_raw_log(spark, lake, records_df(spark, recs[:12]))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    first = lake.ledger.version_path(lake.ledger.current_version(spark))
    ingest_raw_log(spark, lake, records_df(spark, recs))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    assert stale_files(spark, lake.ledger).count() == 0
    listed = [r["path"] for r in stale_files(spark, lake.ledger, retention_hours=0).collect()]
    first_local = first.replace("file:", "")
    expected = sorted(
        f for f in os.listdir(first_local) if not f.startswith(("_", "."))
    )
    assert sorted(p.rsplit("/", 1)[1] for p in listed) == expected
    assert all("/v00000000/" in p for p in listed)


def test_compaction_keeps_rows(spark, lake):
    run_ledger(spark, lake, landed(spark, lake, edge_case_records()))
    before = rows(read_ledger(spark, lake))
    c = compact(spark, lake.ledger)
    assert c.same_rows and c.rows_before == c.rows_after == 12
    assert 1 <= c.files_after <= c.files_before
    assert rows(read_ledger(spark, lake)) == before


def test_compaction_joins_many_small_files(spark, lake):
    run_ledger(spark, lake, landed(spark, lake, edge_case_records()))
    before = rows(read_ledger(spark, lake))
    lake.ledger.write(read_ledger(spark, lake).repartition(6, "source_offset"), lake.ledger.next_version(spark))
    c = compact(spark, lake.ledger, constraints=lake.spec.constraints)
    assert c.same_rows and c.files_before > 1 == c.files_after
    assert rows(read_ledger(spark, lake)) == before


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, lake, tmp_path):
    landing = tmp_path / "landing"
    recs = edge_case_records()
    records_df(spark, recs[:10]).coalesce(1).write.parquet(str(landing / "part1"))
    src = str(landing) + "/*"
    q = start_ingest(stream_records(spark, src, max_files_per_trigger=1), lake, {"availableNow": True})
    q.awaitTermination()
    assert read_raw_log(spark, lake).count() == 10
    # New records arrive after the restart, with copies of records already read.
    records_df(spark, recs[10:] + recs[:3]).coalesce(1).write.parquet(str(landing / "part2"))
    q = start_ingest(stream_records(spark, src, max_files_per_trigger=1), lake, {"availableNow": True})
    q.awaitTermination()
    raw = read_raw_log(spark, lake)
    assert raw.count() == 25 == raw.select("source_offset").distinct().count()


def test_scheduled_refresh_reads_only_new_records(spark, lake):
    assert refresh(spark, lake).input_rows == 0 and lake.ledger.current_version(spark) is None
    recs = edge_case_records()
    ingest_raw_log(spark, lake, records_df(spark, recs[:12]))
    first = refresh(spark, lake)
    assert first.input_rows == 12 and first.gold_version == 0
    ingest_raw_log(spark, lake, records_df(spark, recs))
    second = refresh(spark, lake)
    assert second.input_rows == 13 and second.gold_version == 1
    third = refresh(spark, lake)
    assert third.input_rows == 0 and third.gold_version is None
    assert lake.gold.current_version(spark) == 1
    assert rows(read_ledger(spark, lake)) == rows(ledger_of(records_df(spark, recs)))
    assert read_quarantine(spark, lake).count() == 7
    assert read_gold(spark, lake).count() == 3


def test_gold_publish_replaces_emptied_groups(spark, lake):
    recs = [change(1, "c", 1, "a", 5.0, "SETTLED"), change(2, "c", 1, "b", 5.0, "SETTLED", merchant="m2")]
    run_ledger(spark, lake, landed(spark, lake, recs))
    publish_gold(spark, lake)
    assert read_gold(spark, lake).count() == 2
    ingest_raw_log(spark, lake, records_df(spark, [change(3, "d", 2, "b", 5.0, "SETTLED", merchant="m2")]))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    publish_gold(spark, lake)
    assert [r["merchant_id"] for r in read_gold(spark, lake).collect()] == ["m1"]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("fold_share", [0.0, 0.3, 100.0])
def test_merging_in_small_batches_gives_the_same_ledger(spark, lake, monkeypatch, broadcast_rows, fold_share):
    import tidemark.plans.jobs as jobs

    monkeypatch.setattr(jobs, "MERGE_BROADCAST_MAX_ROWS", broadcast_rows)
    recs = edge_case_records()
    changes = valid_of(records_df(spark, recs))
    states = []
    for low, high in ((1, 12), (18, 26), (12, 18), (1, 26)):
        batch = latest_per_key(changes.filter(F.col("source_offset").between(low, high - 1)), "transaction_id")
        written = merge_batch(spark, lake, batch, source_rows=batch.count(), fold_share=fold_share)
        states.append((lake.ledger.current_version(spark), rows(read_ledger(spark, lake))))
    assert written is None  # the last batch has nothing new
    assert states[-1][1] == rows(ledger_of(records_df(spark, recs)))
    assert read_history(spark, lake).first()["operationMetrics"]["numOutputRows"] == str(len(states[-1][1]))
    for version, state in states:  # earlier versions can still be read, whole or as change sets
        assert rows(lake.ledger.read(spark, version)) == state
    base, sets = lake.ledger.layers(spark)
    assert (base, sets) == {0.0: (2, []), 100.0: (0, [1, 2])}.get(fold_share, (base, sets))


def test_a_small_batch_writes_only_its_own_rows(spark, lake):
    merge_batch(spark, lake, ledger_of(records_df(spark, [change(i, "c", 1, f"t{i}", 1.0, "SETTLED") for i in range(50)])))
    batch = [change(60, "u", 2, "t7", 2.0, "SETTLED"), change(61, "c", 2, "new", 3.0, "SETTLED"), change(3, "c", 1, "t3", 1.0, "SETTLED")]
    merge_batch(spark, lake, ledger_of(records_df(spark, batch)))
    written = spark.read.parquet(lake.ledger.change_sets.version_path(1)).orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.change_type, r.replaced and r.replaced.amount) for r in written] == [("new", "INSERT", None), ("t7", "UPDATE", 1)]
    assert lake.ledger.layers(spark) == (0, [1])
    assert read_ledger(spark, lake).count() == 51
    assert compact(spark, lake.ledger).rows_after == 51
    assert lake.ledger.layers(spark) == (2, [])


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_change_set_files_follow_the_batch(spark, lake, monkeypatch, broadcast_rows):
    import tidemark.plans.jobs as jobs

    monkeypatch.setattr(jobs, "MERGE_BROADCAST_MAX_ROWS", broadcast_rows)
    first, second = ([change(i, "c", i, f"t{i % 80}", 1.0, "SETTLED") for i in ids] for ids in (range(1, 41), range(41, 121)))
    merge_batch(spark, lake, ledger_of(records_df(spark, first)))
    merge_batch(spark, lake, ledger_of(records_df(spark, second)).repartition(8), source_rows=80)
    written = lake.ledger.change_sets.read(spark, 1)
    assert written.count() == 80 and written.select("_metadata.file_name").distinct().count() == 1


def test_cleanup_deletes_only_listed_files_and_keeps_the_current_version(spark, lake):
    recs = edge_case_records()
    ingest_raw_log(spark, lake, records_df(spark, recs[:12]))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    ingest_raw_log(spark, lake, records_df(spark, recs))
    run_ledger(spark, lake, read_raw_log(spark, lake))
    before = rows(read_ledger(spark, lake))
    listed = spark.createDataFrame(stale_files(spark, lake.ledger, retention_hours=0).collect(), "path string, length bigint")
    assert delete_stale_files(spark, listed) == listed.count() > 0
    assert stale_files(spark, lake.ledger, retention_hours=0).count() == 0
    assert rows(read_ledger(spark, lake)) == before


def test_cleanup_never_deletes_files_it_did_not_write(spark, tmp_path):
    # A made-up file outside anything this process wrote.
    stray = tmp_path / "elsewhere" / "part-0.parquet"
    stray.parent.mkdir()
    stray.write_bytes(b"x")
    listed = spark.createDataFrame([(f"file:{stray}", 1)], "path string, length bigint")
    assert delete_stale_files(spark, listed) == 0
    assert stray.exists()


def test_replayed_micro_batch_changes_nothing(spark, lake):
    from tidemark.streaming.refresh import start_ledger_stream

    recs = edge_case_records()
    ingest_raw_log(spark, lake, records_df(spark, recs[:12]))
    ingest_raw_log(spark, lake, records_df(spark, recs))
    start_ledger_stream(spark, lake, max_files_per_trigger=1).awaitTermination()
    ledger, quarantined = rows(read_ledger(spark, lake)), read_quarantine(spark, lake).count()
    versions = lake.ledger.current_version(spark)
    # Drop the last commit marker of this test's own checkpoint, as a crash
    # after the batch's writes but before its commit would leave it.
    commits = os.path.join(lake.refresh_checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    q = start_ledger_stream(spark, lake, max_files_per_trigger=1)
    q.awaitTermination()
    assert any(p["numInputRows"] > 0 for p in q.recentProgress)
    assert lake.ledger.current_version(spark) == versions
    assert rows(read_ledger(spark, lake)) == ledger
    assert read_quarantine(spark, lake).count() == quarantined == 7


def test_history_metrics_count_inserted_and_replaced_keys(spark):
    from tidemark.plans import runs
    from data_dirs import tables_dir
    from tidemark.plans.changefeed import split_records, topic_records

    d = tables_dir("sf0.01")
    hist = {r["version"]: r for r in runs.write_history(spark, d).collect()}
    early, late = split_records(topic_records(spark, d), runs.SPLIT_AT)
    first, second = ledger_of(early), ledger_of(late)
    both = first.alias("f").join(second.alias("s"), "transaction_id")
    replaced = both.filter(
        F.struct("s.source_ts_ms", "s.source_offset") >= F.struct("f.source_ts_ms", "f.source_offset")
    ).count()
    inserted = second.join(first, "transaction_id", "left_anti").count()
    assert hist[0]["operation"] == "CREATE" and hist[1]["operation"] == "MERGE"
    assert hist[0]["operationMetrics"]["numOutputRows"] == str(first.count())
    assert hist[1]["operationMetrics"]["numInserted"] == str(inserted)
    assert hist[1]["operationMetrics"]["numUpdated"] == str(replaced)
    assert hist[1]["operationMetrics"]["numOutputRows"] == str(ledger_of(topic_records(spark, d)).count())


def test_distinct_records_keeps_one_row_per_id_both_ways(spark):
    from tidemark.sources.broker import distinct_records

    recs = edge_case_records()
    df = records_df(spark, recs + recs[:4] + recs[:2])
    def by_id(rows_):
        return sorted(rows_, key=lambda r: (r["topic"], r["partition"], r["offset"]))

    for bound in (0, 1000):
        out = distinct_records(df, max_broadcast_ids=bound)
        assert out.columns == df.columns
        assert by_id(out.collect()) == by_id(records_df(spark, recs).collect())
    assert distinct_records(records_df(spark, recs)).count() == 25


def test_refresh_publishes_gold_that_a_stopped_run_left_behind(spark, lake):
    landed(spark, lake, edge_case_records())
    refresh(spark, lake)
    publish_version = lake.gold.current_version(spark)
    ledger = lake.ledger.read(spark)
    lake.ledger.write(ledger, lake.ledger.next_version(spark))
    assert refresh(spark, lake).gold_version == publish_version + 1
    assert refresh(spark, lake).gold_version is None


def test_streamed_table_may_be_a_directory(spark, tmp_path):
    source = spark.read.parquet(f"{tables_dir('sf0.001')}/change_messages.parquet")
    source.repartition(3).write.parquet(f"{tmp_path}/change_messages.parquet")
    assert runs.bronze_ingest(spark, str(tmp_path)).count() == runs.bronze_ingest(spark, tables_dir("sf0.001")).count() > 0


def test_dates_of_impossible_times_are_null(spark):
    row = spark.sql("select 1776000000000000000L as nanos, 0L as zero").select(epoch_millis_date(F.col("nanos")), epoch_millis_date(F.col("zero"))).first()
    assert row[0] is None and str(row[1]) == "1970-01-01"


def test_row_checksum_sees_a_moved_value(spark):
    a, b = (spark.createDataFrame([r], "x string, y string") for r in (("a", None), (None, "a")))
    assert row_checksum(a).first() != row_checksum(b).first()


@pytest.mark.parametrize("open_partitions", [2, 32])
def test_a_rewrite_does_not_sort_whole_rows_by_partition(spark, tmp_path, monkeypatch, open_partitions):
    import tidemark.sources.tables as tables

    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], tables.VersionedTable.write

    def watched(table, df, *args):
        seen.append(df.sparkSession.conf.get(setting))
        return write(table, df, *args)

    monkeypatch.setattr(tables, "OPEN_PARTITIONS", open_partitions)
    monkeypatch.setattr(tables.VersionedTable, "write", watched)
    before = spark.conf.get(setting, None)
    table = tables.AppendedTable(str(tmp_path / "log"), spark.range(0).selectExpr("id", "id AS day").schema, ("day",))
    table.append(spark.range(70).selectExpr("id", "id % 7 AS day"))
    table.rewrite(table.read(spark).coalesce(1).orderBy("id"))
    assert seen == [str(open_partitions)] and spark.conf.get(setting, None) == before
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(i, i % 7) for i in range(70)]
    assert table.read(spark).select("_metadata.file_path").distinct().count() >= 7

"""Shards that match the mixture of sources. All rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tidemark.llm import shards
from tidemark.llm.shards import interleave, write_shards

ROWS = "doc_id long, source string, shard string, _bucket string"  # the last two clash with the operator's own names


@pytest.fixture(params=[100_000, 16], ids=["one bucket", "many buckets"])
def bucket_rows(request, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_ROWS", request.param)


def test_every_shard_matches_the_mixture(spark, bucket_rows):
    sources = ["web"] * 300 + ["books"] * 120 + [None] * 41 + [""] * 7 + [f"site{i}" for i in range(12)]
    rows = [(i, s, "x", "y") for i, s in enumerate(sources)] + [(5, "web", "x", "y")] * 2 + [(None, "web", "x", "y")]
    found = interleave(spark.createDataFrame(rows, ROWS), 8, seed=3)
    assert found.columns == ["doc_id", "source", "_bucket", "shard", "slot"]
    taken = found.collect()
    assert Counter((r.doc_id, r.source) for r in taken) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in taken:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r.source for r in taken).items():
        held = Counter(r.shard for r in taken if r.source == source)
        assert all(abs(held[s] - n / 8) <= 3 for s in range(8))
    again = {(r.doc_id, r.shard, r.slot) for r in interleave(spark.createDataFrame(rows, ROWS).repartition(5), 8, seed=3).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in taken}
    assert again != {(r.doc_id, r.shard, r.slot) for r in interleave(spark.createDataFrame(rows, ROWS), 8, seed=4).collect()}


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(i, "a", "", "") for i in range(3)], ROWS)
    assert sorted(r.slot for r in interleave(few, 8).collect()) == [0, 0, 0]
    assert interleave(few.limit(0), 8).count() == 0


def test_written_shards_are_in_order(spark, tmp_path):
    write_shards(spark.createDataFrame([(i, "ab"[i % 2], "", "") for i in range(50)], ROWS), str(tmp_path / "out"), 4)
    rows = spark.read.parquet(str(tmp_path / "out" / "shard=2")).coalesce(1).collect()
    assert len(rows) in (12, 13) and sorted(r.slot for r in rows) == list(range(len(rows)))

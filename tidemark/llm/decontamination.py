"""Benchmark decontamination: greedy string tiling of test items over documents."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15  # odd, so the rolling hash keeps all 64 bits
SCHEMA = "id long, item_id long, coverage double, tiles array<struct<item_start:int,text_start:int,words:int>>"
TILES = pa.list_(pa.struct([("item_start", pa.int32()), ("text_start", pa.int32()), ("words", pa.int32())]))


def words(text: str | None) -> list[str]:
    """Lower-cased words of a text, without punctuation at their ends."""
    return [w.strip(".,;:!?\"'()[]{}") for w in (text or "").lower().split()]


def rolling_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` word numbers."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(ids) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + ids[i:len(ids) - size + 1 + i].astype(np.uint64) + np.uint64(1)
    return out


def greedy_tiles(item: np.ndarray, text: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs ``(item start, text start, words)``, longest first.

    ``seeds`` are starts of equal runs of ``least`` words.  Each round extends
    the seeds whose words are all free, marks the longest run (the earliest of
    equals) and goes on until no run of ``least`` free words is left.
    """
    free, used, tiles = [True] * len(item), set(), []
    while seeds:
        best, alive = (0, 0, 0), []
        ahead: dict[tuple[int, int], int] = {}
        for i, j in sorted(seeds, reverse=True):
            if not all(free[i + n] and j + n not in used for n in range(least)):
                continue
            alive.append((i, j))
            n = ahead[i, j] = ahead[i + 1, j + 1] + 1 if (i + 1, j + 1) in ahead else least
            if (n, -i, -j) > (best[0], -best[1], -best[2]):
                best = (n, i, j)
        n, i, j = best
        if not n:
            break
        tiles.append((i, j, n))
        free[i:i + n] = [False] * n
        used.update(range(j, j + n))
        seeds = alive
    return tiles


class TestItems:
    """Word numbers and seed hashes of a block of test items."""

    __test__ = False

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.least, self.numbers, self.items = least, {}, []
        hashes, where = [], []
        for item_id, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words(text)], np.int64)
            for at, h in enumerate(rolling_hashes(ids, least)):
                hashes.append(h)
                where.append((len(self.items), at))
            self.items.append((item_id, ids))
        order = np.argsort(np.array(hashes, np.uint64), kind="stable")
        self.hashes = np.array(hashes, np.uint64)[order]
        self.where = [where[i] for i in order]

    def matches(self, text: str | None, coverage: float):
        """``item_id, coverage, tiles`` of every item that the text covers enough of."""
        ids = np.fromiter(map(self.numbers.get, found := words(text), [-1] * len(found)), np.int64, len(found))
        known = np.convolve(ids >= 0, np.ones(self.least, int), "valid") == self.least if len(ids) >= self.least else np.zeros(0, bool)
        if not len(self.hashes) or not known.any():
            return
        hashes = rolling_hashes(ids, self.least)
        seeds = defaultdict(list)
        from_, to = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        for at in np.flatnonzero(known & (to > from_)):
            for item, start in self.where[from_[at]:to[at]]:
                if np.array_equal(self.items[item][1][start:start + self.least], ids[at:at + self.least]):
                    seeds[item].append((start, int(at)))
        for item, pairs in sorted(seeds.items()):
            item_id, own = self.items[item]
            if len({i + n for i, _ in pairs for n in range(self.least)}) < coverage * len(own):
                continue
            tiles = greedy_tiles(own, ids, pairs, self.least)
            share = sum(t[2] for t in tiles) / len(own)
            if share >= coverage:
                yield item_id, share, tiles


def _match_batches(batches, items, coverage: float):
    for batch in batches:
        rows = [(doc.as_py(), *m) for doc, text in zip(*batch.columns) for m in items.value.matches(text.as_py(), coverage)]
        ids, item_ids, shares, tiles = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(item_ids, pa.int64()), pa.array(shares, pa.float64()),
            pa.array([[dict(zip(("item_start", "text_start", "words"), t)) for t in x] for x in tiles], TILES),
        ], ["id", "item_id", "coverage", "tiles"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_words: int = 5, min_coverage: float = 0.5, block_chars: int = 16_000_000) -> DataFrame:
    """``id, item_id, coverage, tiles``: documents that hold a test item, in whatever order.

    A tile is a run of at least ``min_words`` words that item and document
    share; ``coverage`` is the share of the item's words in non-overlapping
    tiles.  The test items are sent to the executors in blocks of at most
    about ``block_chars`` characters, each a pass over the documents, so a
    large benchmark needs more passes and no more memory.  Items shorter than
    ``min_words`` never match.  NULL texts are empty; NULL ids are kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found, block, size = [], [], 0

    def search():
        shared = spark.sparkContext.broadcast(TestItems(block, min_words))
        return rows.mapInArrow(partial(_match_batches, items=shared, coverage=min_coverage), SCHEMA)

    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct().orderBy("item_id", "text").toLocalIterator():
        if block and size + len(text) > block_chars:
            found.append(search())
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    found.append(search())
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    leaks = benchmark_overlaps(docs, benchmark, id_col, **settings).select(F.col("id").alias("_leak_id")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leak_id"], "left_anti")

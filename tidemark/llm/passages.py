"""Removal of repeated passages: byte strings that an earlier document also has."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.sampling import in_sample
from tidemark.llm.storage import materialize

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that every power has an inverse
POSITION_BITS = 20
CHUNK = (1 << POSITION_BITS) - 1
ENTRY = np.dtype([("seed", "<i4"), ("span", "<i8"), ("check", "<i4"), ("id", "<i8"), ("start", "<i4"), ("count", "<u2"), ("anchor", "<u2"),
                  ("before", "<u2"), ("after", "<u2")])
RUN = ("span", "check", "seed")  # what runs that are equal as a whole share: 96 bits of two hashes of all bytes, and the seed
HOT = 1 << 17  # entries of one seed from which its windows are compared in a shuffle of their own
HASHED_PER_STEP = 4096
TEXT_PER_STEP = 1 << 23
COMMON_FROM = 1 << 18  # entries of one seed that one task can well take
COMMON_SEEDS = 100_000
SAMPLED_SHARE = 1 / 64
PIECES = "bucket int, seed long, id long, start int, count int, anchor int, piece binary, h1 long, h2 long"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads a polynomial hash's high bits over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which any substring's hash follows in two steps."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        self.powers, self.inverses = self._tables(base, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, base: int, n: int):
        if base not in cls._powers or len(cls._powers[base][0]) < n:
            tables = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(max(n, CHUNK + 1), axis=1)
            tables[:, 0] = 1
            cls._powers[base] = tuple(np.multiply.accumulate(tables, axis=1))
        return cls._powers[base]

    def __call__(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverses[start]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``most`` bytes, and how many of these each shares with the next.

    Suffixes are compared eight bytes at a time, so ``data`` goes on for up to seven bytes after the last one.
    """
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, _whole_words(most))[starts])
    order = np.lexsort(suffixes.view(">u8").astype(np.uint64).T[::-1])
    suffixes = suffixes[order, :most]
    differ = suffixes[1:] != suffixes[:-1]
    return order, np.where(differ.any(axis=1), differ.argmax(axis=1), most)


def _whole_words(length: int) -> int:
    return -(-length // 8) * 8


def earlier_windows(data: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray, ids: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """``entry, window`` of every window that an entry with a smaller id has too.

    An entry's windows start at ``first`` and the ``count - 1`` bytes after it
    and all hold its seed, which starts at ``anchor``.  The seeds' suffixes are
    sorted once.  Windows that reach ``left`` bytes back from the seed are
    equal when those bytes are, and no common extension between their suffixes
    in sorted order falls below the rest of the window.  Equal hashes are
    checked byte by byte.
    """
    hashes = PrefixHashes(data)
    order, shared = sort_suffixes(data, anchor, length)
    ranked = anchor[order]
    first, count, ids = first[order], count[order], ids[order]
    reach = ranked - first
    entries, windows = [], []
    for left in range(int(reach.max(initial=-1)) + 1):
        own = np.flatnonzero((left <= reach) & (left > reach - count))
        runs = np.concatenate([[0], np.cumsum(shared < length - left)])[own]
        before = hashes(ranked[own] - left, left)
        least, at = _earliest([before, runs], ids[own], places=True)
        gone = least < ids[own]
        for i in range(1, left + 1):
            gone &= data[ranked[own] - i] == data[ranked[own[at]] - i]
        entries.append(order[own[gone]])
        windows.append((reach[own] - left)[gone])
    return (np.concatenate(entries), np.concatenate(windows)) if entries else (np.zeros(0, np.int64),) * 2


def _half(length: int, seed: int) -> int:
    """Bytes that every window has on one side of its seed at least."""
    return -(-(length - seed) // 2)


def seed_entries(data: np.ndarray, ends: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """``document, start, count, seed place`` of runs of windows that share their least seed, and five hashes.

    The hashes are those of the seed, twice of the whole run, and of the seed
    with the bytes before it and with those after it that half of the windows have.

    A window is a string of ``length`` bytes inside one document, documents
    ending at ``ends``.  Its least seed, by hash, depends on its bytes alone,
    so equal windows anywhere have the same one at the same place.
    """
    n, width = len(data), length - seed + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 5
    hashes = PrefixHashes(data)
    seeds = _mixed(hashes(np.arange(n - seed + 1), seed))
    low = np.uint64(CHUNK)
    least = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    at = (least & low).astype(np.int64)
    starts = np.arange(len(at))
    doc = np.searchsorted(ends, starts, "right")
    inside = starts + length <= ends[np.minimum(doc, len(ends) - 1)]
    change = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])]))
    count = np.diff(np.append(change, len(at)))
    change, count = change[inside[change]], count[inside[change]]
    anchor = at[change]
    span = _mixed(hashes(change, count + length - 1) + (anchor - change).astype(np.uint64) * np.uint64(BASES[1]) + count.astype(np.uint64))
    check = _mixed(PrefixHashes(data, BASES[1])(change, count + length - 1))
    half = _half(length, seed)
    before, after = (_mixed(hashes(np.clip(at, 0, n - seed - half), seed + half)) for at in (anchor - half, anchor))
    return doc[change], change, count, anchor, seeds[anchor], span, check, before, after


def _blocks(texts: list[bytes], length: int):
    """Texts laid end to end in blocks; long ones are cut into pieces that overlap by all but one byte of a window.

    Yields the bytes, where each piece ends, and each piece's text and offset.
    """
    parts, ends, origin, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), CHUNK - length + 1):
            piece = text[at:at + CHUNK]
            if size + len(piece) > CHUNK:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(ends), np.array(origin)
                parts, ends, origin, size = [], [], [], 0
            size += len(piece)
            parts.append(piece)
            ends.append(size)
            origin.append((row, at))
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(ends), np.array(origin)


def _earliest(classes: list[np.ndarray], ids: np.ndarray, places: bool = False):
    """For each row, the smallest id among rows equal in all ``classes``, and on request a row that has it."""
    order = np.lexsort((ids, *classes))
    new = np.zeros(len(ids), bool)
    new[:1] = True
    for c in classes:
        new[1:] |= c[order[1:]] != c[order[:-1]]
    at = np.empty(len(ids), np.int64)
    at[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(ids) else order
    return (ids[at], at) if places else ids[at]


def _several_ids(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether rows with another id have a row's key too."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    several = np.empty(len(keys), bool)
    if len(keys):
        several[order] = np.repeat(np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first), np.diff(np.append(first, len(keys))))
    return several


def _slices(batches):
    return (part for batch in batches for part in text_slices(batch, batch.schema.get_field_index("text"), TEXT_PER_STEP))


def _entries(rows: pa.RecordBatch, length: int, seed: int) -> np.ndarray:
    """All runs of windows of some documents (``id, text``)."""
    ids = rows.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    texts = [(t.as_py() or "").encode("utf-8", "replace") for t in rows.column(1)]
    found = [np.empty(0, ENTRY)]
    for data, ends, origin in _blocks(texts, length):
        doc, start, count, anchor, seeds, spans, checks, before, after = seed_entries(data, ends, length, seed)
        entries = np.empty(len(doc), ENTRY)
        entries["seed"], entries["check"] = (x.astype(np.uint32).view(np.int32) for x in (seeds, checks))  # the low halves
        entries["before"], entries["after"] = (x.astype(np.uint16) for x in (before, after))
        entries["span"], entries["count"] = spans.view(np.int64), count
        entries["id"], entries["anchor"] = ids[origin[doc, 0]], anchor - start
        entries["start"] = start - np.concatenate([[0], ends[:-1]])[doc] + origin[doc, 1]
        found.append(entries)
    return np.concatenate(found)


def _seed_batches(batches, length: int, seed: int):
    for rows in _slices(batches):
        seeds, n = np.unique(_entries(rows, length, seed)["seed"], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seeds), pa.array(n)], ["seed", "n"])


def _common_seeds(docs: DataFrame, length: int, seed: int) -> np.ndarray:
    """Seeds with so many entries that one task shouldn't get them all, judged by a sample of the documents.

    Which seeds these are only decides how they are spread: their windows are
    compared all the same, so it is enough to know the most common ones.
    """
    sample = docs.filter(in_sample(SAMPLED_SHARE, "id")).mapInArrow(partial(_seed_batches, length=length, seed=seed), "seed int, n long")
    counts = sample.groupBy("seed").agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON_FROM * SAMPLED_SHARE)
    return np.array(sorted(r["seed"] for r in counts.orderBy(F.desc("n"), "seed").limit(COMMON_SEEDS).collect()), np.int32)


def _entry_batches(batches, length: int, seed: int, buckets: int, common: np.ndarray):
    """Packed entries by bucket, and the intervals that an earlier document of the batch already covers (bucket NULL).

    A seed's entries share a bucket, but those of common seeds are dealt by
    their whole run.
    """
    for rows in _slices(batches):
        entries = _entries(rows, length, seed)
        repeated = _earliest([entries[n] for n in RUN], entries["id"]) < entries["id"]
        gone, entries = entries[repeated], entries[~repeated]
        dealt = np.where(np.isin(entries["seed"], common), entries["span"], entries["seed"].astype(np.int64) * 0x9E3779B1)
        bucket = (dealt.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        numbers, at = np.unique(bucket[order], return_index=True)
        packed = [b"".join(part[n].tobytes() for n in ENTRY.names) for part in np.split(entries[order], at[1:])] if len(at) else []
        yield pa.RecordBatch.from_arrays([pa.array([*numbers.astype(int).tolist()], pa.int32()), pa.array(packed, pa.binary())], ["bucket", "entries"])
        if len(gone):  # a bucket of their own, spread over the tasks
            parts = np.array_split(gone, -(-len(gone) // 50_000))
            yield pa.RecordBatch.from_arrays([
                pa.array([-1 - int(p["seed"][0] % buckets) for p in parts], pa.int32()),
                pa.array([b"".join(p[n].tobytes() for n in ENTRY.names) for p in parts], pa.binary())], ["bucket", "entries"])


def _unpacked(payload: bytes) -> np.ndarray:
    n = len(payload) // ENTRY.itemsize
    out, at = np.empty(n, ENTRY), 0
    for name in ENTRY.names:
        kind = ENTRY[name]
        out[name] = np.frombuffer(payload, kind, n, at)
        at += n * kind.itemsize
    return out


def _judge_bucket(table: pa.Table, length: int, seed: int, common: np.ndarray) -> pa.Table:
    """Entries with an equal earlier one are gone; those that may share single windows with another document stay open.

    Equal windows have equal bytes around their seed, and on one side of it
    half of the rest at least.  So an entry is only opened if another document
    has its seed together with that many bytes before or after it.  Common
    seeds have entries in other buckets too, so all of theirs that are left stay open.
    """
    entries = np.concatenate([_unpacked(p.as_py()) for p in table["entries"]])
    if table["bucket"][0].as_py() < 0:
        gone, hot = np.ones(len(entries), bool), np.zeros(len(entries), bool)
    else:
        gone = _earliest([entries[n] for n in RUN], entries["id"]) < entries["id"]
        open_ = ~gone & np.isin(entries["seed"], common)
        hot, half = open_.copy(), _half(length, seed)
        most = entries["anchor"].astype(np.int64)  # bytes before the seed in the first window, and in the last
        least = most - entries["count"] + 1
        for side, reached in (("before", most >= half), ("after", least <= length - seed - half)):
            own = np.flatnonzero(~gone & ~hot & reached)
            keys = (entries["seed"][own].astype(np.int64) << 16) + entries[side][own]
            open_[own] |= _several_ids(keys, entries["id"][own])
        _, kind, size = np.unique(entries["seed"][open_], return_inverse=True, return_counts=True)
        hot[open_] |= size[kind] > HOT
        keep = gone | open_
        gone, hot, entries = gone[keep], hot[keep], entries[keep]
    return pa.table({n: pa.array(entries[n].astype(np.int64 if n in ("id", "seed") else np.int32)) for n in ("id", "start", "count", "anchor", "seed")}
                    | {"gone": pa.array(gone), "hot": pa.array(hot)})


def _open_batches(batches, length: int, buckets: int):
    """Open entries with their bytes, by bucket of their seed; of hot seeds, every window's 128-bit hash instead."""
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
    names = [x.split()[0] for x in PIECES.split(", ")]
    for batch in _slices(batches):
        at, rows, hot, own = {n: i for i, n in enumerate(batch.schema.names)}, [], [], []
        for id_, text, spots in zip(*(batch.column(at[n]) for n in ("id", "text", "spots"))):
            text = text.as_py().encode("utf-8", "replace")
            for s in spots.as_py():
                piece = text[s["start"]:s["start"] + s["count"] + length - 1]
                if s["hot"]:
                    hot.append(piece)
                    own.append((id_.as_py(), s["start"], s["count"]))
                else:
                    rows.append((s["seed"] % buckets, s["seed"], id_.as_py(), s["start"], s["count"], s["anchor"], piece, None, None))
        columns = zip(*rows) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        for n in range(0, len(hot), HASHED_PER_STEP):
            data = np.frombuffer(b"".join(hot[n:n + HASHED_PER_STEP]), np.uint8)
            ids, starts, counts = (np.array(x) for x in zip(*own[n:n + HASHED_PER_STEP]))
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            places = inner + np.repeat(np.cumsum(counts + length - 1) - (counts + length - 1), counts)
            hashes = [_mixed(PrefixHashes(data, base)(places, length)).view(np.int64) for base in BASES]
            columns = {"id": np.repeat(ids, counts), "start": np.repeat(starts, counts) + inner, "h1": hashes[0], "h2": hashes[1]}
            yield pa.RecordBatch.from_arrays([pa.array(columns[c], k) if c in columns else pa.nulls(len(inner), k) for c, k in zip(names, kinds)], names)


def _compare_bucket(table: pa.Table, length: int) -> pa.Table:
    """Runs of windows of a bucket's entries that an earlier document has, as ``id, start, count``."""
    pieces = table["piece"].to_pylist()
    data = np.frombuffer(b"".join([*pieces, bytes(_whole_words(length))]), np.uint8)  # so that the last suffixes are long enough
    ends = np.cumsum([len(p) for p in pieces])
    first = np.concatenate([[0], ends[:-1]])
    ids, start, count, anchor = (table[n].to_numpy() for n in ("id", "start", "count", "anchor"))
    entry, window = earlier_windows(data, first, count, first + anchor, ids, length)
    place = np.unique((entry << 16) + window)
    new = np.flatnonzero(np.diff(place, prepend=-2) != 1)
    entry, window = place[new] >> 16, place[new] & 0xFFFF
    return pa.table({"id": pa.array(ids[entry]), "start": pa.array((start[entry] + window).astype(np.int32)),
                     "count": pa.array(np.diff(np.append(new, len(place))).astype(np.int32))})


def _cut_batches(batches):
    for batch in _slices(batches):
        at, rows = {n: i for i, n in enumerate(batch.schema.names)}, []
        spots = batch.column(at["spots"])
        starts, stops = (np.asarray(x) for x in spots.flatten().flatten())
        ends = np.cumsum(np.asarray(spots.value_lengths().fill_null(0)))
        for text, end, begin in zip(batch.column(at["text"]), ends, np.concatenate([[0], ends[:-1]])):
            data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
            gone = np.zeros(len(data), bool)
            if end > begin:
                n = len(data) + 1
                gone = np.cumsum(np.bincount(starts[begin:end], minlength=n) - np.bincount(stops[begin:end], minlength=n))[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((len(data), len(data) - len(kept), int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)),
                         kept, hashlib.sha256(kept).hexdigest()))
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(at["id"]), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def repeated_passages(docs: DataFrame, length: int = 50, seed: int = 20) -> DataFrame:
    """``id, start, stop``: byte intervals of ``docs`` (``id, text``) that earlier documents have too.

    Windows of ``length`` bytes are found by their least seed of ``seed``
    bytes.  A run of windows that is equal in an earlier document goes at
    once.  Runs whose seed another document has with some of the bytes beside
    it are opened: their suffixes are sorted to compare window by window.  The windows of a seed
    with very many different surroundings are compared by a shuffle on their
    hashes instead, so that no task gets them all.
    """
    buckets = 4 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    common = _common_seeds(docs, length, seed)
    entries = docs.mapInArrow(partial(_entry_batches, length=length, seed=seed, buckets=buckets, common=common), "bucket int, entries binary")
    spots = materialize(entries.groupBy("bucket").applyInArrow(
        lambda t: _judge_bucket(t, length, seed, common), "id long, start int, count int, anchor int, seed long, gone boolean, hot boolean"), "passage-runs")
    opened = spots.filter("not gone").groupBy("id").agg(F.collect_list(F.struct("start", "count", "anchor", "seed", "hot")).alias("spots"))
    pieces = materialize(docs.join(opened, "id").mapInArrow(partial(_open_batches, length=length, buckets=buckets), PIECES), "passage-pieces")
    compared = pieces.filter("bucket is not null").groupBy("bucket").applyInArrow(lambda t: _compare_bucket(t, length), "id long, start int, count int")
    windows = pieces.filter("bucket is null").select("id", "start", "h1", "h2")
    first = windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    later = windows.join(first, ["h1", "h2"]).filter("first < id").select("id", "start", F.lit(1).alias("count"))
    return spots.filter("gone").select("id", "start", "count").union(compared).union(later).select(
        "id", "start", (F.col("start") + F.col("count") + (length - 1)).alias("stop"))


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, seed: int = 20) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept, kept_sha256`` per document.

    Every byte goes that lies in a string of ``length`` bytes which also
    starts in a document with a smaller id; ``kept`` is what is left of the
    UTF-8 text, which may end inside a character.  Texts are compared as they
    come in, so a passage stays in the first document that has it.  NULL texts
    are empty, and rows with a NULL id are left out.  Rows that share an id
    count as one document: a passage found in one is cut from all at that place.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).filter("id is not null")
    spots = repeated_passages(rows, length, seed).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spots"))
    return rows.join(spots, "id", "left").mapInArrow(
        _cut_batches, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

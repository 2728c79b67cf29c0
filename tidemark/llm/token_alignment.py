"""Alignment of two tokenizers' tokens over the same texts."""

from __future__ import annotations

import hashlib
import json
import re
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import text_slices
from tidemark.llm.storage import materialize

# How byte-level vocabularies split text before merging, and the characters that stand for bytes in them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AS_THEMSELVES = [*range(33, 127), *range(161, 173), *range(174, 256)]
LONG_WHITE = re.compile(r"\s{1000}")  # more than the split above can look back over
TEXT_PER_STEP = 1 << 20
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
REMEMBERED_WINDOWS = 200_000
BROADCAST_MAX_PAIRS = 2_000_000
B_IDS = 1 << 24  # a linked pair of ids is the number a * B_IDS + b


class ByteTokens:
    """Byte-level byte-pair tokens of a ``tokenizers`` JSON file, special tokens left out."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        values = {chr(b): b for b in AS_THEMSELVES} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in AS_THEMSELVES)}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._file = file

    @cached_property
    def _slow(self) -> Tokenizer:
        """The same tokenizer without that limit on white space, at a quarter of the speed."""
        tokenizer = Tokenizer.from_str(self._file.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._slow.encode(t, add_special_tokens=False).ids, np.int64) if LONG_WHITE.search(t)
                else self._fast.encode_to_numpy(t, disallowed_special=()).astype(np.int64) for t in texts]


class PieceTokens:
    """Tokens of a SentencePiece model, as the bytes that they stand for."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        every = range(self._model.get_piece_size())
        self.bytes = [bytes([int(p[1:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                      for i in every for p in [self._model.id_to_piece(i)]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first, first + 1, ...`` of runs of the given sizes, end to end."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """A tokenizer with its tokens' bytes in one array."""

    def __init__(self, tokens: ByteTokens | PieceTokens):
        self.encode, self.bytes = tokens.encode, tokens.bytes
        self.length = np.array([len(t) for t in self.bytes])
        self.spaced = np.array([t[:1] == b" " for t in self.bytes])
        self._first = np.cumsum(self.length) - self.length
        self._all = np.frombuffer(b"".join(self.bytes), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        return self._all[_runs(self._first[ids], self.length[ids])].tobytes()


class Aligner:
    """Aligns texts window by window, and remembers windows by their ids.

    A window starts before a token with a leading space if both tokenizers
    have one there; in most texts that is a word.
    """

    def __init__(self, file_a: bytes, file_b: bytes):
        self.sides = [Vocabulary(ByteTokens(file_a)), Vocabulary(PieceTokens(file_b))]
        self.signs = [f"{i}{sign}" for i in range(max(len(side.bytes) for side in self.sides)) for sign in ",|;"]
        self.sign_sizes = np.array([len(x) for x in self.signs])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.text: list[str] = []
        self.size = self.links = np.zeros(0, np.int64)

    def _learn(self, ids: list[np.ndarray], cuts: list[np.ndarray], new: np.ndarray) -> None:
        """Aligns windows seen for the first time, all in one go.

        They are laid end to end, so that a byte where tokens of both
        tokenizers end is the same number on both sides.
        """
        sizes = [np.diff(c)[new] for c in cuts]
        a, b = (x[_runs(c[:-1][new], size)] for x, c, size in zip(ids, cuts, sizes))
        ends = [np.cumsum(side.length[x]) for side, x in zip(self.sides, (a, b))]
        shared = np.intersect1d(*ends, assume_unique=True)
        last_a, last_b = (np.searchsorted(e, shared) for e in ends)
        in_a, in_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        groups = np.searchsorted(last_a, np.cumsum(sizes[0]) - 1) + 1  # up to each window's end

        # The written form: each group's A ids, then its B ids, every id with the sign that follows it.
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)
        written = np.empty(len(a) + len(b), np.int64)
        written[at_a], written[at_b] = 3 * a, 3 * b
        written[at_a[last_a]] += 1
        written[at_b[last_b]] += 2
        text = "".join(map(self.signs.__getitem__, written.tolist()))
        stops = np.cumsum(self.sign_sizes[written])[at_b[last_b]][groups - 1].tolist()
        self.text += [text[i:j - 1] for i, j in zip([0, *stops], stops)]
        self.size = np.append(self.size, np.diff(groups, prepend=0))
        self.links = np.append(self.links, a[last_a].astype(np.int64) * B_IDS + b[last_b])

    def _windows(self, ids: list[np.ndarray], cuts: list[np.ndarray], which: np.ndarray) -> np.ndarray:
        """Numbers of some of the windows between ``cuts``, looked up by their ids."""
        data_a, data_b = (x.tobytes() for x in ids)
        found, new, known = [], [], self.known
        for n, i, i2, j, j2 in zip(which.tolist(), *((4 * c[which + more]).tolist() for c in cuts for more in (0, 1))):
            key = data_a[i:i2] + b"|" + data_b[j:j2]
            at = known.get(key)
            if at is None:
                at = known[key] = len(self.text) + len(new)
                new.append(n)
            found.append(at)
        if new:
            self._learn(ids, cuts, np.array(new))
        return np.array(found, np.int64)

    def _tokens(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Both tokenizers' ids per text; none where they don't give the text back."""
        spaced = [" " + t for t in texts]
        data = [t.encode() for t in spaced]
        found = [side.encode(x) for side, x in zip(self.sides, (spaced, texts))]
        if "" in texts or any(side.joined(np.concatenate(ids)) != b"".join(data) for side, ids in zip(self.sides, found)):
            same = [bool(t) and all(side.joined(ids[i]) == data[i] for side, ids in zip(self.sides, found)) for i, t in enumerate(texts)]
            found = [[x if ok else x[:0] for x, ok in zip(ids, same)] for ids in found]
        return found

    def _classes(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each window, a number that windows with equal ids share, and the first window with each number."""
        sizes = [np.diff(c) for c in cuts]
        mixed = sum(size.astype(np.uint64) * odd for size, odd in zip(sizes, ODD))
        for x, c, odd in zip(ids, cuts, ODD):
            place = np.arange(len(x)) - np.repeat(c[:-1], np.diff(c)) + 1
            value = (x.astype(np.uint64) + odd) * (place.astype(np.uint64) * odd | np.uint64(1))
            total = np.append(np.uint64(0), np.cumsum(value ^ (value >> np.uint64(29)), dtype=np.uint64))
            mixed = mixed * odd + total[c[1:]] - total[c[:-1]]
        _, first, number = np.unique(mixed, return_index=True, return_inverse=True)
        example = first[number]
        for x, c, size in zip(ids, cuts, sizes):  # equal hashes count only with equal ids
            if (size != size[example]).any() or (x != x[_runs(c[:-1][example], size)]).any():
                return np.arange(len(mixed)), np.arange(len(mixed))
        return number, first

    def align(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray]]:
        """``n_a, n_b, groups, links`` per text: the groups as text, and the ids of the two tokens at each group's end as one number."""
        if len(self.known) > REMEMBERED_WINDOWS:
            self._forget()
        tokens = self._tokens(texts)
        counts = [np.array([len(x) for x in side]) for side in tokens]
        ids = [np.concatenate(side).astype(np.int32) for side in tokens]
        starts = [np.cumsum(side.length[x]) - side.length[x] for side, x in zip(self.sides, ids)]
        shared = np.intersect1d(*(s[side.spaced[x]] for s, side, x in zip(starts, self.sides, ids)), assume_unique=True)
        cuts = [np.append(np.searchsorted(s, shared), len(x)) for s, x in zip(starts, ids)]
        number, first = self._classes(ids, cuts)
        windows = self._windows(ids, cuts, first)[number]

        sizes = self.size[windows]
        links = self.links[_runs((np.cumsum(self.size) - self.size)[windows], sizes)]
        text_ends = np.searchsorted(cuts[0][:-1], np.cumsum(counts[0]))
        link_ends = np.append(0, np.cumsum(sizes))[text_ends]
        written = list(map(self.text.__getitem__, windows.tolist()))
        out, begin, last = [], 0, 0
        for n_a, n_b, end, stop in zip(*(c.tolist() for c in counts), text_ends.tolist(), link_ends.tolist()):
            out.append((n_a, n_b, ";".join(written[begin:end]), links[last:stop]))
            begin, last = end, stop
        return out


_aligners: dict[int, Aligner] = {}


def _align_batches(batches, files, keep_groups: bool):
    key = hash(files.value)
    if key not in _aligners:  # one for each worker process, so that later tasks find its windows
        _aligners.clear()
        _aligners[key] = Aligner(*files.value)
    aligner = _aligners[key]
    for batch in batches:
        for rows in text_slices(batch, 1, TEXT_PER_STEP):
            found = aligner.align([t.as_py() or "" for t in rows.column(1)])
            n_a, n_b, groups, links = zip(*found)
            ends = np.cumsum([0, *map(len, links)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                pa.array(groups if keep_groups else [None] * len(groups), pa.string()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links)))],
                ["id", "n_a", "n_b", "groups_sha256", "groups", "links"])


def align_tokens(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a SentencePiece model (B) line up in each text.

    Both encode the whole text after a leading space.  Wherever a token of
    each ends at the same byte, a group of ids ends, and its last tokens are
    linked.  Columns: ``id``, ``n_a``, ``n_b`` (tokens), ``groups_sha256`` of
    the groups written as ``a1,a2|b1;a3|b2``, ``groups`` (that text, with
    ``keep_groups``) and ``links`` (one number for each linked pair of ids).
    NULL and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens and the empty string for a hash.  Rows that repeat an
    id are aligned each for itself.
    """
    files = []
    for path in (byte_tokenizer_file, piece_model_file):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_align_batches, files=shared, keep_groups=keep_groups),
        "id long, n_a long, n_b long, groups_sha256 string, groups string, links array<long>")


def score_links(aligned: DataFrame, max_broadcast_pairs: int = BROADCAST_MAX_PAIRS) -> DataFrame:
    """``aligned`` with what its links say about the whole corpus, instead of the links themselves.

    ``n_links`` counts a text's links and ``count_sum`` adds up how often each
    linked pair of ids is linked in all texts; ``n_best`` counts the links whose
    pair is the most frequent one (or ties with it) of its B id.  The table of
    pairs is broadcast if it is small enough, and joined by a shuffle otherwise.
    """
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    pairs = rows.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("b", F.col("pair") % B_IDS)
    pairs = materialize(pairs, "linked-ids")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    best = pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    if pairs.count() <= max_broadcast_pairs:
        best = F.broadcast(best)
    sums = rows.select("_row", F.explode("links").alias("pair")).join(best, "pair").groupBy("_row").agg(
        F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return rows.join(sums, "_row", "left").withColumn("n_links", F.size("links").cast("long")).fillna(0, ["n_best", "count_sum"]).drop("_row", "links")

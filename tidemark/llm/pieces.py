"""SentencePiece encoding and decoding of whole texts with a byte-pair model."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = re.compile(r" *(?:[^\W\d_²]+|(?:[^\w ]|[\d_²])+)| +")  # spaces, then letters or other characters
CACHED_UNITS = 400_000
CACHED_LENGTH = 40


class _Units(dict):
    """Encoded units seen so far, emptied when full."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = np.array(self.encode(unit), np.int32).tobytes()
        if len(unit) <= CACHED_LENGTH:
            if len(self) >= CACHED_UNITS:
                self.clear()
            self[unit] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the vocabulary of a byte-pair model that falls back to bytes.

    A space stands for the model's word mark.  A word mark in the text itself
    has no piece and goes to bytes, so that decoding gives every text back.
    """

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(m.get_piece_size())
        plain = [i for i in every if not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i) or m.is_byte(i))]
        self.text = {i: m.id_to_piece(i).replace("▁", " ") for i in plain}
        self.ids = {t: i for i, t in self.text.items()}
        self.rank = {t: -m.get_score(i) for t, i in self.ids.items()}
        if any(len(UNIT.findall(t)) > 1 for t in self.ids):
            raise ValueError("pieces that join words or letters and other characters are not supported")
        self.bytes = [i for i in every if m.is_byte(i)]
        self.out = [self.text.get(i, "").encode() for i in every]
        for value, i in enumerate(self.bytes):
            self.out[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        sizes = defaultdict(set)
        for t in self.ids:
            sizes[t[-2:]].add(len(t))
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.joins: dict[tuple[int, int], bool] = {}
        self.units = _Units(self.encode_unit)
        self.ends: dict[str, int] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces that byte-pair merges make of a short text."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            if not ranks or (least := min(ranks)) == np.inf:
                return parts
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merges leave piece ``b`` right after piece ``a`` as they are."""
        if (a, b) not in self.joins:
            self.joins[a, b] = self._merged(self.text[a] + self.text[b]) == [self.text[a], self.text[b]]
        return self.joins[a, b]

    def _path(self, run: str, first: int, start: list[int], end: int) -> list[int]:
        """Boundaries of the surviving path that ends at ``end``, last first."""
        path = [end]
        while path[-1] > first:
            path.append(start[path[-1] - first])
        return path

    def encode_run(self, run: str) -> list[int]:
        """Viterbi over piece boundaries, where only pieces that may follow each other connect.

        Exactly one path to each boundary survives, and the one to the end is
        what merging the whole run gives.  Only boundaries that a further
        piece can start from matter: once their paths meet, everything up to
        the meeting point is committed and forgotten.
        """
        ids: list[int] = []
        first, last, start = 0, [-1], [0]  # of the boundaries from `first` on: the piece that ends there, and its start

        def commit(path: list[int]) -> None:
            for a, b in zip(path[::-1], path[-2::-1]):
                piece = last[b - first]
                ids.extend([piece] if piece >= 0 else [self.bytes[x] for x in run[a:b].encode()])

        for end in range(1, len(run) + 1):
            for at in range(end - 1, max(first, end - self.longest) - 1, -1):
                piece = self.ids.get(run[at:end])
                if piece is not None and ((before := last[at - first]) < 0 or self.may_follow(before, piece)):
                    break
            else:
                at, piece = end - 1, -1
            last.append(piece)
            start.append(at)
            if end - first >= 4 * self.longest and end % self.longest == 0:
                paths = [self._path(run, first, start, e) for e in range(end - self.longest + 1, end + 1)]
                meet = max(set(paths[0]).intersection(*paths[1:]))
                if meet > first:
                    commit(paths[0][paths[0].index(meet):])
                    del last[:meet - first], start[:meet - first]
                    first = meet
        commit(self._path(run, first, start, len(run)))
        return ids

    def _last_piece(self, word: str) -> int:
        """Last piece on the one path that survives to the end of a short word, -1 for a character without piece.

        It depends on the letters so far only, so words share it by prefix.
        """
        piece = self.ends.get(word)
        if piece is None:
            for size in (*self.sizes.get(word[-2:], ()), 1):
                piece = self.ids.get(word[-size:])
                if piece is not None and size <= len(word):
                    at = len(word) - size
                    if not at or (before := self._last_piece(word[:at])) < 0:
                        break
                    follows = self.joins.get((before, piece))
                    if self.may_follow(before, piece) if follows is None else follows:
                        break
            else:
                piece = -1
            self.ends[word] = piece
        return piece

    def encode_word(self, word: str) -> list[int]:
        """The same ids as :meth:`encode_run`, for words short enough to remember."""
        if len(self.ends) > 2 * CACHED_UNITS:
            self.ends.clear()
        ids = []
        while word:
            piece = self._last_piece(word)
            if piece >= 0:
                ids.append(piece)
                word = word[:-len(self.text[piece])]
            else:
                ids.extend(self.bytes[x] for x in reversed(word[-1].encode()))
                word = word[:-1]
        return ids[::-1]

    def _spaces(self, n: int) -> list[int]:
        ids = []
        while n:
            size = next(s for s in range(min(n, self.longest), 0, -1) if " " * s in self.ids)
            ids.append(self.ids[" " * size])
            n -= size
        return ids

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a unit; its spaces merge with each other last."""
        word = unit.lstrip(" ")
        if not word:
            return self._spaces(len(unit))
        spare = len(unit) - len(word) - 1
        encode = self.encode_word if len(word) < CACHED_LENGTH else self.encode_run
        if spare < 0:
            return encode(word)
        ids = encode(" " + word)
        if spare and ids[0] == self.ids[" "]:
            return self._spaces(spare + 1) + ids[1:]
        return self._spaces(spare) + ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.units.__getitem__, UNIT.findall(" " + text))) if text else b""

    def decode(self, ids) -> str:
        return b"".join(map(self.out.__getitem__, ids)).decode("utf-8", "replace")[1:]


_codecs: dict[int, PieceCodec] = {}


def _codec(model) -> PieceCodec:
    """One codec per worker process and model, so that later tasks find its cache filled."""
    key = hash(model.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model.value)
    return _codecs[key]


def _encode_batches(batches, model):
    codec = _codec(model)
    for batch in batches:
        parts, exact = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            parts.append(codec.encode(text))
            exact.append(codec.decode(np.frombuffer(parts[-1], np.int32).tolist()) == text)
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), ids), pa.array(exact)],
                                         ["id", "ids", "exact"])


def _decode_batches(batches, model):
    codec = _codec(model)
    for batch in batches:
        texts = [codec.decode(ids.as_py() or ()) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def _shared_model(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, exact`` per document: its piece ids, and whether decoding them gives the text back.

    NULL and empty texts have no ids.  The ids are those of the model's own
    library, except that a word mark (U+2581) in a text is kept as bytes.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_encode_batches, model=_shared_model(docs, model_file)), "id long, ids array<int>, exact boolean")


def decode_texts(encoded: DataFrame, model_file: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``id, text`` from piece ids; NULL ids give the empty text."""
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(
        partial(_decode_batches, model=_shared_model(encoded, model_file)), "id long, text string")

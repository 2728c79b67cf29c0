"""Line deduplication: exact repeats, and lines one word apart, keep the earliest."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

BASE = 0x9E3779B97F4A7C15  # odd, so dividing by it is exact modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
ITSELF = -1
WHERE = "struct<id:long,copy:long,line:int>"
BROADCAST_ROWS = 500_000  # of less than 100 bytes each; more are shuffled


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether at most one word inserted, removed or replaced turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    same = next((i for i in range(n) if a[i] != b[i]), n)
    a, b = a[same:], b[same:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def deletion_variants(words: list[str]) -> np.ndarray:
    """Hash of the words without each one in turn, then of all of them, in one pass."""
    n = len(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, n)
    powers = np.multiply.accumulate(np.full(n + 1, BASE, np.uint64))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)])
    without = before[:-1] + (before[-1] - before[1:]) * np.uint64(INVERSE)
    return np.append(without, before[-1]).view(np.int64)


def _half_keys(line: str, min_words: int) -> Column:
    """Keys of which lines at most one word apart share one: by turns of a first and of a last half.

    One changed word leaves the first or the last half as it is.  Halves are
    those of the shorter line, so a line has keys for its own length and for
    the length below.
    """
    n = F.length(line) - F.length(F.replace(F.col(line), F.lit(" "), F.lit(""))) + 1
    keys = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(F.lit("first"), length, F.call_function("substring_index", F.col(line), F.lit(" "), half)))
        keys.append(F.xxhash64(F.lit("last"), length, F.call_function("substring_index", F.col(line), F.lit(" "), half - length)))
    return F.when(n >= min_words, F.array(*keys)).when(n == min_words - 1, F.array(*keys[:2]))


def _variant_batches(batches, min_words: int):
    for batch in batches:
        where, variants, gaps = [], [], []
        for row, (line, first, last) in enumerate(zip(*batch.columns[1:])):
            words = line.as_py().split(" ")
            n, found = len(words), deletion_variants(words)
            # With a shared first half the change is after it, with a shared last half before that.
            at = np.arange((n - 1) // 2 if not last.as_py() else 0, n if first.as_py() else n // 2 + 1) if n >= min_words else np.zeros(0, int)
            where.append(np.full(len(at) + 1, row))
            variants.append(np.append(found[at], found[-1]))
            gaps.append(np.append(at, ITSELF))
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (where, variants, gaps)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(joined[0])), pa.array(joined[1]), pa.array(joined[2], pa.int32())],
                                         ["own", "variant", "gap"])


def _verified(batches):
    for batch in batches:
        good = [within_one_word(a.as_py().split(" "), b.as_py().split(" ")) for a, b in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0)], ["own"]).filter(pa.array(good, pa.bool_()))


def _near_lines(classes: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """``own``: first places of lines that an earlier line is one word apart from."""
    halves = classes.select("h1", F.posexplode("halves").alias("side", "half"))
    shared = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).filter("a != b").select("half")
    chosen = halves.join(shared, "half").groupBy("h1").agg(
        F.max(F.col("side") % 2 == 0).alias("first"), F.max(F.col("side") % 2 == 1).alias("last"))
    chosen = materialize(classes.select("h1", "own.*").join(chosen, "h1").drop("h1"), "half-alike")
    place = ["id", "copy", "line"]
    texts = materialize(lines.join(_broadcast_if_small(chosen), place).dropDuplicates(place).select(
        F.struct(*place).alias("own"), "content", "first", "last"), "near-lines")
    variants = materialize(texts.mapInArrow(lambda b: _variant_batches(b, min_words), f"own {WHERE}, variant long, gap int"), "variants")

    # Lines that differ in the word at one place leave the same words and the
    # same gap; a line that lacks a word is what the longer one leaves.
    best = variants.groupBy("variant", "gap").agg(F.min("own").alias("same_gap"))
    whole = best.filter(F.col("gap") == ITSELF).select("variant", F.col("same_gap").alias("shorter"))
    longer = best.filter(F.col("gap") != ITSELF).groupBy("variant").agg(F.min("same_gap").alias("longer"))
    replaced = variants.filter(F.col("gap") != ITSELF).join(best, ["variant", "gap"]).select("own", F.col("same_gap").alias("other"))
    added = variants.filter(F.col("gap") != ITSELF).join(whole, "variant").select("own", F.col("shorter").alias("other"))
    removed = variants.filter(F.col("gap") == ITSELF).join(longer, "variant").select("own", F.col("longer").alias("other"))
    pairs = replaced.union(added).union(removed).filter(F.col("other") < F.col("own")).distinct()
    ends = materialize(pairs.select("own", "other", F.explode(F.array("own", "other")).alias("end")), "line-pairs")
    at_end = texts.select(F.col("own").alias("end"), "content").join(_broadcast_if_small(ends), "end")
    both = at_end.groupBy("own", "other").agg(F.min_by("content", "end").alias("a"), F.max_by("content", "end").alias("b"))
    return both.select("own", "a", "b").mapInArrow(_verified, f"own {WHERE}").distinct()


def _broadcast_if_small(places: DataFrame, rows: str = "1") -> DataFrame:
    """Few rows go to every task, so that what they are joined with isn't shuffled.

    ``rows`` is SQL for how many rows of usual size one counts for.
    """
    return F.broadcast(places) if (places.agg(F.sum(F.expr(rows))).first()[0] or 0) <= BROADCAST_ROWS else places


def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(text, numbers):
        if numbers is None or not len(numbers):
            return text
        numbers = set(numbers)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in numbers)

    return pd.Series([cut(*row) for row in zip(texts, gone)], dtype=object)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """``id, copy, gone`` for documents with lines that an earlier one repeats: their numbers, from 0.

    Earlier means a smaller id, then a smaller line number.  A line goes when
    an earlier line equals it or, if the longer of both has ``min_words`` or
    more words, is one word inserted, removed or replaced away; what else
    becomes of that earlier line doesn't matter.  Words are what single spaces
    separate.  Blank lines (only ASCII white space) stay.

    Only lines that share a half with another emit their variants: one edit
    always leaves a half whole, so no pair is lost.  ``copy`` is a hash of the
    text and tells rows with one id but different texts apart.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna().withColumn("copy", F.xxhash64("text"))
    written = (F.col("content") >= "!") | F.col("content").rlike(r"\S")  # most lines start with a character after the white ones
    lines = rows.select("id", "copy", F.posexplode(F.split("text", "\n")).alias("line", "content")).filter(written)
    spots = materialize(lines.select(
        "id", "copy", "line", F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
        _half_keys("content", min_words).alias("halves")), "lines")
    classes = materialize(spots.groupBy("h1", "h2").agg(
        F.min(F.struct("id", "copy", "line")).alias("own"), F.any_value("halves").alias("halves"),
        (F.count("*") > 1).alias("repeated")), "line-classes")
    near = materialize(_near_lines(classes, lines, min_words), "lines-near-others").withColumn("near", F.lit(True))
    cut = materialize(classes.select("h1", "h2", "own", "repeated").join(_broadcast_if_small(near), "own", "left")
                      .filter("repeated OR near").drop("repeated"), "classes-to-cut")
    return (spots.select("id", "copy", "line", "h1", "h2").join(_broadcast_if_small(cut), ["h1", "h2"])
            .filter(F.col("near") | (F.struct("id", "copy", "line") != F.col("own")))
            .groupBy("id", "copy").agg(F.sort_array(F.collect_set("line")).alias("gone")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5,
                removed_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, in the same columns.

    ``removed_col`` names a further column for the numbers of the lines taken
    out.  Rows with a NULL id or text stay as they are.
    """
    gone = materialize(repeated_lines(docs, id_col, text_col, min_words).select(
        F.col("id").alias("_own_id"), F.col("copy").alias("_own_copy"), F.col("gone").alias("_gone")), "lines-to-cut")
    gone = _broadcast_if_small(gone, "1 + size(_gone) / 10")
    joined = docs.join(gone, (docs[id_col] == gone["_own_id"]) & (F.xxhash64(docs[text_col]) == gone["_own_copy"]), "left")
    without = F.pandas_udf(_without_lines, "string")
    columns = [without(docs[c], F.col("_gone")).alias(c) if c == text_col else docs[c] for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce("_gone", F.array().cast("array<int>")).alias(removed_col))
    return joined.select(*columns)

"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import connected_components
from tidemark.llm.storage import materialize

HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words.

    Words are runs of non-white ASCII characters after lower-casing A-Z.
    A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_PER_STEP):
        part = np.fromiter(hashes, np.uint64, min(SHINGLES_PER_STEP, n - at))
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprint_batches(batches, shingle_words: int):
    for batch in batches:
        prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["id", "copy", "print"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, copy, print`` per row of ``docs``; a NULL text counts as empty.

    ``copy`` is a hash of the text and tells rows with one id but different texts apart.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), "id long, copy long, print long")


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``print`` values ``max_bits`` or fewer bits apart.

    Every fingerprint emits all values within half the distance.  Two of them
    are close enough exactly when they share such a value, and all that share
    one are mutually close, so each value links its holders to the smallest
    of them instead of pairing them all.  A value has at most as many holders
    as a fingerprint has variants.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even, so that half of it is a whole radius")
    flips = [sum(1 << i for i in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    flips = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x).cast("long") for x in flips])
    near = prints.select("print", F.explode(F.transform(flips, lambda x: F.col("print").bitwiseXOR(x))).alias("variant"))
    held = near.withColumn("a", F.min("print").over(Window.partitionBy("variant")))
    return (held.filter(F.col("a") != F.col("print"))
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("print"))) <= max_bits)
            .select("a", F.col("print").alias("b")).distinct())


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, copy, print, group`` per document: near-duplicates share the group, its smallest id.

    Documents are in one group when a chain of fingerprints, each at most
    ``max_bits`` from the next, joins them.  Texts without words have the
    fingerprint 0 and are linked like any other.  Rows with a NULL id have a
    NULL group unless other rows share or link to their fingerprint; repeated
    ids give repeated rows.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    linked = connected_components(link_fingerprints(first.select("print"), max_bits), "a", "b")
    classes = first.join(linked, first["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("group"))
    return prints.join(classes.join(smallest, "component").select("print", "group"), "print").select("id", "copy", "print", "group")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat that id all stay, and so do rows with a NULL id.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    extra = groups.filter("id != group").select(F.col("id").alias("_extra_id"), F.col("copy").alias("_extra_copy"))
    return docs.join(extra, (docs[id_col] == extra["_extra_id"]) & (F.xxhash64(docs[text_col]) == extra["_extra_copy"]), "left_anti")

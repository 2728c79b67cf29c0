"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)
BLOCK = 64
CACHED_WORDS = 300_000
SCHEMA = "id long, score double, evidence array<struct<id:long,similarity:double,toxic:int>>"
EVIDENCE = pa.list_(pa.struct([("id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))


def word_terms(word: str) -> list[str]:
    """A word's terms: itself, and its first letters, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class _WordTerms(dict):
    """Numbers of the chosen terms of each word seen so far, emptied when full."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.numbers[t] for t in word_terms(word) if t in self.numbers)
        return found


class Vectorizer:
    """TF-IDF vectors of unit length over a fixed choice of terms."""

    def __init__(self, idf: dict[str, float]):
        self.terms, self.idf = list(idf), np.array(list(idf.values()))
        self.words = None

    def __getstate__(self):
        return {**self.__dict__, "words": None}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if self.words is None:
            self.words = _WordTerms({t: i for i, t in enumerate(self.terms)})
        found = Counter(t for ts in filter(None, map(self.words.__getitem__, WORD.findall((text or "").lower()))) for t in ts)
        ids = np.array(sorted(found), np.int64)
        weights = np.array([1 + np.log(found[t]) for t in ids.tolist()]) * self.idf[ids]
        return ids, weights / (np.linalg.norm(weights) or 1)


class ExampleIndex:
    """Inverted lists of labelled examples in blocks, with each term's largest weight per block."""

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], n_terms: int):
        examples = sorted(examples, key=lambda e: (int(e[2][np.argmax(e[3])]), e[0]))  # alike ones share blocks
        self.ids = np.array([e[0] for e in examples], np.int64)
        self.toxic = np.array([e[1] for e in examples], np.int64)
        blocks = -(-len(examples) // BLOCK)
        self.most = np.zeros((n_terms, blocks), np.float32)
        lists: dict[tuple[int, int], list] = {}
        for row, (_, _, terms, weights) in enumerate(examples):
            for t, w in zip(terms.tolist(), weights.tolist()):
                lists.setdefault((t, row // BLOCK), []).append((row % BLOCK, w))
        self.lists = {}
        for (t, b), pairs in lists.items():
            rows, weights = zip(*pairs)
            self.lists[t, b] = np.array(rows), np.array(weights)
            self.most[t, b] = np.nextafter(np.float32(max(weights)), np.float32(2))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples, best first; only blocks that can hold one are scored."""
        bound = weights @ self.most[terms]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or len(scores) == k and bound[b] < scores[-1]:
                break
            own = np.zeros(BLOCK)
            for t, w in zip(terms.tolist(), weights.tolist()):
                if (t, b) in self.lists:
                    at, x = self.lists[t, b]
                    own[at] += w * x
            hit = np.flatnonzero(own)
            hit = hit[self.ids[b * BLOCK + hit] != but] if but is not None else hit
            rows, scores = np.concatenate([rows, b * BLOCK + hit]), np.concatenate([scores, own[hit]])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
        return rows, scores


def isotonic(x: np.ndarray, y: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing rate of ``y`` by ``x`` as points to interpolate, each pool shrunk to ``prior`` by one row."""
    pools: list[list[float]] = []
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            a, b, n = pools.pop()
            pools[-1] = [pools[-1][0] + a, pools[-1][1] + b, pools[-1][2] + n]
    points = np.array([[a / n, (b + prior) / (n + 1)] for a, b, n in pools])
    return points[:, 0], np.maximum.accumulate(points[:, 1])


class ToxicityModel:
    """Calibrated vote of a text's nearest labelled examples."""

    def __init__(self, vectorize: Vectorizer, examples: list[tuple[int, int, np.ndarray, np.ndarray]], k: int):
        self.vectorize, self.k = vectorize, k
        self.rate = (sum(e[1] for e in examples) + 1) / (len(examples) + 2)
        silent = [e[1] for e in examples if not len(e[2])]
        self.silent = (sum(silent) + self.rate) / (len(silent) + 1)
        told = [e for e in examples if len(e[2])]
        self.index = ExampleIndex(told, max(len(vectorize.terms), 1)) if told else None
        votes = np.array([self._vote(*self.index.nearest(e[2], e[3], k, but=e[0])) for e in told])
        self.points = isotonic(votes, np.array([e[1] for e in told]), self.rate) if told else (np.array([0.0]), np.array([self.rate]))

    def _vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic among the neighbours, weighted by nearness, with the overall rate as one faint neighbour."""
        weights = cosines / (1.05 - np.minimum(cosines, 1))
        return float((weights @ self.index.toxic[rows] + 0.1 * self.rate) / (weights.sum() + 0.1))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and the three nearest examples as evidence."""
        terms, weights = self.vectorize(text)
        if not len(terms) or self.index is None:
            return self.silent, []
        rows, cosines = self.index.nearest(terms, weights, self.k)
        score = float(np.interp(self._vote(rows, cosines), *self.points))
        return score, [{"id": int(self.index.ids[r]), "similarity": float(c), "toxic": int(self.index.toxic[r])}
                       for r, c in zip(rows[:3], cosines[:3])]


def _term_counts(batches):
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(*batch.columns):
            own = {t for w in set(WORD.findall((text.as_py() or "").lower())) for t in word_terms(w)}
            seen.update(own)
            if label.as_py():
                toxic.update(own)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
                                          pa.array([toxic[t] for t in seen], pa.int64())], ["term", "seen", "toxic"])


def _example_vectors(batches, vectorize):
    for batch in batches:
        found = [vectorize(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(2), pa.array([f[0] for f in found], pa.list_(pa.int64())),
            pa.array([f[1] for f in found], pa.list_(pa.float64()))], ["id", "toxic", "terms", "weights"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_examples: int = 16_000, max_terms: int = 5_000, min_z: float = 6.5, k: int = 15) -> ToxicityModel:
    """Fits on a bounded sample of labelled documents.

    ``labels`` holds ``id, toxic`` (0 or 1).  Of them the ``max_examples``
    with the smallest hashes are used, and equal texts with one label count as
    one.  The terms are those whose share of toxic examples differs from the overall one
    by ``min_z`` standard errors.
    Without labelled documents every text scores one half.
    """
    chosen = labels.select(F.col("id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna().orderBy(
        F.xxhash64("_id"), "_id", "toxic").limit(max_examples).dropDuplicates(["_id"])
    sample = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("_id")).groupBy(F.sha2("text", 256), "toxic").agg(F.min(F.struct("id", "text")).alias("kept"))
    sample = materialize(sample.select("kept.id", "kept.text", "toxic"), "labelled")
    n, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return ToxicityModel(Vectorizer({}), [], k)
    rate = (bad + 1) / (n + 2)
    counts = sample.select("text", "toxic").mapInArrow(_term_counts, "term string, seen long, toxic long").groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    z = F.abs(F.col("toxic") - F.col("seen") * rate) / F.sqrt(F.col("seen") * rate * (1 - rate))
    terms = counts.withColumn("z", z).filter(F.col("z") >= min_z).orderBy(F.desc("z"), "term").limit(max_terms).collect()
    vectorize = Vectorizer({r["term"]: 1 + np.log(n / r["seen"]) for r in terms})
    rows = sample.mapInArrow(partial(_example_vectors, vectorize=vectorize),
                             "id long, toxic int, terms array<long>, weights array<double>").collect()
    return ToxicityModel(vectorize, [(r[0], r[1], np.array(r[2], np.int64), np.array(r[3])) for r in sorted(rows, key=lambda r: r[0])], k)


def _score_batches(batches, model):
    score = model.value.score
    for batch in batches:
        scores, evidence = zip(*(score(t.as_py()) for t in batch.column(1))) if len(batch) else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, EVIDENCE)],
                                         ["id", "score", "evidence"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, evidence`` per document; NULL and empty texts score as texts without a telling term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_score_batches, model=shared), SCHEMA)

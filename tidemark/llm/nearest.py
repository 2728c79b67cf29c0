"""Nearest vectors by inner product, found with randomly rotated one-bit codes."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROTATION_SEED = 7
QUERIES_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL, empty or all zero and hold only finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def rotation(dim: int) -> np.ndarray:
    """The random orthogonal matrix for vectors of this length."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed sign bits of rotated vectors, with each vector's correction and error scale."""

    def __init__(self, vectors: np.ndarray):
        self.dim = vectors.shape[1]
        self.turn = rotation(self.dim)
        top = np.abs(vectors).max(axis=1, keepdims=True)
        length = np.linalg.norm(vectors / top, axis=1) * top[:, 0]
        turned = (vectors / length[:, None]) @ self.turn
        self.bits = np.packbits(turned > 0, axis=1)
        kept = np.minimum(np.abs(turned).sum(axis=1) / np.sqrt(self.dim), 1.0)  # cosine of vector and code
        self.correction = length / (kept * np.sqrt(self.dim))
        self.error = length * np.sqrt(1 - kept**2) / (kept * np.sqrt(max(self.dim - 1, 1)))

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Estimated inner products with queries of unit length, one row per query."""
        signs = np.unpackbits(self.bits, axis=1, count=self.dim).astype(np.float32) * 2 - 1
        return ((queries @ self.turn).astype(np.float32) @ signs.T) * self.correction


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1)


def search_block(query_ids, queries, ids, vectors, k: int, deviations: float):
    """``query row, vector row, score`` of each query's ``k`` best in one block of vectors.

    The best by estimate are scored exactly; their k-th score is the mark that
    any other vector's estimate plus error bound must reach to be scored too.
    """
    codes = OneBitCodes(vectors)
    top = np.abs(queries).max(axis=1, keepdims=True)
    unit = queries / top / np.linalg.norm(queries / top, axis=1, keepdims=True)  # a query's own length changes no order
    out = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = unit[at:at + QUERIES_AT_ONCE]
        guess = codes.estimate(part)
        guess[query_ids[at:at + QUERIES_AT_ONCE, None] == ids[None, :]] = -np.inf
        reach = guess + deviations * codes.error
        first = min(2 * k, len(ids))
        for row, q in enumerate(part):
            best = np.argpartition(-guess[row], first - 1)[:first]
            scores = np.where(np.isfinite(guess[row, best]), _exact(vectors[best], q), -np.inf)
            mark = np.partition(scores, -k)[-k] if first > k else -np.inf
            near = np.flatnonzero((reach[row] >= mark - 1e-5 * abs(mark) if np.isfinite(mark) else True) & np.isfinite(guess[row]))
            near = np.union1d(near, best[np.isfinite(scores)])
            scores = _exact(vectors[near], queries[at + row])
            top = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(top), at + row), near[top], scores[top]))
    return [np.concatenate(x) for x in zip(*out)]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False), np.float64).reshape(rows, -1)


def _one_of_each(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows that repeat an id only the smallest vector, component by component."""
    ids, vectors = table["id"].to_numpy(), _matrix(table["vector"], len(table))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        first = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


SCHEMA = "query_id long, id long, score double"


def _search_cell(queries: pa.Table, vectors: pa.Table, k: int, deviations: float) -> pa.Table:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    if not len(queries) or not len(vectors):
        return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int64(), pa.float64()))})
    (query_ids, wanted), (ids, held) = _one_of_each(queries), _one_of_each(vectors)
    q, v, score = search_block(query_ids, wanted, ids, held, k, deviations)
    return pa.table(dict(zip(names, (query_ids[q], ids[v], score))))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, deviations: float = 3.0, queries_per_group: int = 4096,
                    vectors_per_group: int = 8192) -> DataFrame:
    """``query_id, rank, id, score``: each query's ``k`` largest inner products.

    Queries and vectors are dealt by id into groups of about the given sizes,
    and every query group meets every vector group in a task of its own, so
    memory is bounded whatever the data.  In a task, one-bit codes estimate
    all inner products and their error bound (``deviations`` standard errors)
    decides which are computed exactly from the original vectors, in double
    precision.  A vector is missed only if its estimate is off by more.

    A query doesn't find its own id.  Ties go to the smaller id.  Of rows that
    repeat an id, the one with the smallest components counts.  Unusable
    vectors take no part, and vectors of different lengths don't meet.
    """
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("dim", F.size("vector"))
    queries, vectors = pick(queries), pick(vectors)
    across, down = (max(1, -(-df.count() // most)) for df, most in ((queries, queries_per_group), (vectors, vectors_per_group)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("across", deal(across)).withColumn("down", every(down))
    right = vectors.withColumn("down", deal(down)).withColumn("across", every(across))
    cell = ["across", "down", "dim"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        partial(_search_cell, k=k, deviations=deviations), SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")

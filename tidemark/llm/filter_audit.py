"""What each of several filters removes, for every order in which they can run."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

MEASURES = ("kept", "removed", "redundant", "unique_fails")


class CountDiagram:
    """A decision diagram over filters, whose nodes hold the weights of the rows that reach them.

    Each level tests one filter; a node is a pair (passing child, failing
    child) in the level below, and equal nodes of a level are one.  Node 0 of
    every level is the empty one.  The last level holds the weights of
    single failure masks.
    """

    def __init__(self, weights: dict[int, np.ndarray], n_filters: int, width: int):
        self.order = list(range(n_filters))
        self.weights = [[np.zeros(width, np.int64)] for _ in range(n_filters + 1)]
        self.nodes = [[(0, 0)] for _ in range(n_filters)]
        self._known = [{(0, 0): 0} for _ in range(n_filters)]
        leaves = {}
        for mask, weight in weights.items():
            leaves[mask] = len(self.weights[-1])
            self.weights[-1].append(weight)
        self.root = self._build(0, leaves)

    def _build(self, level: int, leaves: dict[int, int]) -> int:
        if not leaves:
            return 0
        if level == len(self.order):
            return next(iter(leaves.values()))
        sides = [{m: at for m, at in leaves.items() if m >> level & 1 == side} for side in (0, 1)]
        return self._node(level, *(self._build(level + 1, side) for side in sides))

    def _node(self, level: int, passing: int, failing: int) -> int:
        known = self._known[level]
        if (passing, failing) not in known:
            known[passing, failing] = len(self.nodes[level])
            self.nodes[level].append((passing, failing))
            self.weights[level].append(self.weights[level + 1][passing] + self.weights[level + 1][failing])
        return known[passing, failing]

    def swap(self, level: int) -> None:
        """Exchanges the filters of ``level`` and the next one; no other level changes."""
        upper, lower = self.nodes[level], self.nodes[level + 1]
        self.nodes[level + 1], self._known[level + 1], self.weights[level + 1] = [(0, 0)], {(0, 0): 0}, self.weights[level + 1][:1]
        self.nodes[level] = [
            tuple(self._node(level + 1, lower[passing][side], lower[failing][side]) for side in (0, 1)) for passing, failing in upper]
        self._known[level] = {node: at for at, node in enumerate(self.nodes[level])}
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """``filter, kept, removed`` (weights) along the path of the rows that pass everything so far."""
        found, at = [], self.root
        for level, which in enumerate(self.order):
            passing, failing = self.nodes[level][at]
            found.append((which, self.weights[level + 1][passing], self.weights[level + 1][failing]))
            at = passing
        return found


def neighbour_swaps(n: int) -> list[int]:
    """Positions whose swaps with the next one lead through all orders of ``n`` things, each once."""
    if n < 2:
        return []
    inner, out = neighbour_swaps(n - 1), []
    for i in range(len(inner) + 1):  # the last thing walks to one end, then the others make a step
        down = i % 2 == 0
        out += range(n - 2, -1, -1) if down else range(n - 1)
        if i < len(inner):
            out.append(inner[i] + down)
    return out


def _audit_part(rows: pd.DataFrame, filters: Sequence[str], losses: Sequence[str]) -> pd.DataFrame:
    weights = dict(zip(rows["mask"], rows[["rows", *losses]].to_numpy(np.int64)))
    diagram = CountDiagram(weights, len(filters), 1 + len(losses))
    orders = [("".join(filters[i] for i in diagram.order), diagram.steps())]
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        orders.append(("".join(filters[i] for i in diagram.order), diagram.steps()))

    # First of all, a filter removes all that fail it; last of all, those that fail nothing else.
    fails, unique, shapley = (np.zeros(len(filters), np.int64) for _ in range(3))
    for _, steps in orders:
        fails[steps[0][0]], unique[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for which, _, removed in steps:
            shapley[which] += removed[0]
    return pd.DataFrame(
        [(rows["part"].iloc[0], order, number, kept[0], removed[0], fails[which] - removed[0], unique[which], *removed[1:], shapley[which])
         for order, steps in orders for number, (which, kept, removed) in enumerate(steps, 1)],
        columns=["part", "filter_order", "step", *MEASURES, *[f"{x}_lost" for x in losses], "shapley"])


def audit_filters(masks: DataFrame, filters: Sequence[str], losses: Sequence[str] = ()) -> DataFrame:
    """What every filter removes in every order of the filters, per part.

    ``masks`` has ``part`` (text), ``mask`` (bit i is set where filter i
    fails), ``rows`` and a count for each of ``losses``; counts may come in
    several rows and be negative corrections, as long as their sums are not.
    ``filters`` are one-letter names.  There is a row per part, order and step:

    * ``kept`` and ``removed``: rows left after the step, and taken out by it;
    * ``redundant``: rows that fail the step's filter but went earlier;
    * ``unique_fails``: rows that fail this filter only;
    * ``<loss>_lost``: that count over the removed rows;
    * ``shapley``: rows this filter removes, summed over all orders.

    Rows are summed by mask before anything moves, so a part of any size
    arrives as at most one row for each mask.  The orders are all permutations;
    with more than eight filters there are too many.  An empty table gives no rows.
    """
    if not 1 <= len(filters) <= 8:
        raise ValueError("between one and eight filters can be audited")
    counts = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", *losses)]).filter("rows > 0")
    out = ", ".join(["part string, filter_order string, step int", *[f"{c} long" for c in (*MEASURES, *[f"{x}_lost" for x in losses], "shapley")]])
    return counts.groupBy("part").applyInPandas(lambda rows: _audit_part(rows, filters, losses), out)


def count_failures(docs: DataFrame, conditions: Sequence[Column], marks: DataFrame, losses: Sequence[str], id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The ``masks`` of :func:`audit_filters` for filters on texts, and for one more: exact copies.

    ``conditions`` say of a row of ``docs`` whether it fails, NULL meaning no.
    The last filter is failed by a text that a row with a smaller id has too,
    whatever else that row fails.  ``marks`` (``id`` and a boolean or 0/1
    column for each of ``losses``) tells which rows are a loss; ids that it lacks aren't,
    and of repeated ones the greatest value counts.  A NULL text is empty, a
    NULL part the empty string.  Of rows with one id and text, all but one
    are copies; rows with a NULL id come before all others.

    Copies are never gathered: all rows are counted as copies first, and each
    text's first row is then moved to where it belongs.
    """
    copy = 1 << len(conditions)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn(text_col, text).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0)).alias("mask"),
        F.unhex(F.sha2(F.col(text_col).cast("binary"), 256)).alias("digest"))
    marked = marks.groupBy("id").agg(*[F.max(F.col(c).cast("int")).alias(c) for c in losses])
    rows = materialize(rows.join(marked, "id", "left").fillna(0, list(losses)), "failures")
    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", *losses)).alias("first")).select("first.*")

    def counted(table: DataFrame, bit: int, sign: int) -> DataFrame:
        return table.groupBy("part", (F.col("mask") + bit).alias("mask")).agg(
            (F.count("*") * sign).alias("rows"), *[(F.sum(c) * sign).alias(c) for c in losses])

    return counted(rows, copy, 1).union(counted(first, copy, -1)).union(counted(first, 0, 1))


def distinct_and_all_words(text: Column) -> Column:
    """``words`` and ``different``: how many runs of characters other than ASCII white space a text has."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("different")))[0]

"""Joins against dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set shipped to every executor; beyond it the join shuffles
# (and adaptive execution splits skewed partitions of the large side).
BROADCAST_MAX_KEYS = 2_000_000


def join_dimension_keys(facts: DataFrame, dimension: DataFrame, key: str | list[str], how: str,
                        max_broadcast_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Semi/anti join of ``facts`` against the distinct keys of ``dimension``.

    ``key`` is one column or several; keys match exactly and NULL matches
    nothing.  The key set is counted first; it is broadcast only if within
    the bound, which also keeps a hot key of ``facts`` from landing in one
    task.
    """
    cols = [key] if isinstance(key, str) else list(key)
    dim = [f"_dim_{i}" for i in range(len(cols))]
    keys = dimension.select(*[F.col(c).alias(d) for c, d in zip(cols, dim)]).dropna().distinct()
    n = keys.count()
    right = F.broadcast(keys) if n <= max_broadcast_keys else keys
    cond = None
    for c, d in zip(cols, dim):
        eq = facts[c] == right[d]
        cond = eq if cond is None else cond & eq
    return facts.join(right, cond, how)

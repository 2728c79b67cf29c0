"""Which rows differ between two versions of a keyed table, and in which columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAVES = 1 << 16


def version_diff(old: DataFrame, new: DataFrame, key: str, compared: Sequence[str], shown: Sequence[str],
                 leaves: int = LEAVES) -> DataFrame:
    """One row per key that is in one version only or differs in a ``compared`` column.

    Keys are dealt over ``leaves`` by hash, and each leaf's rows are summed up
    to a checksum in both versions.  Only rows of leaves whose checksums differ
    are joined, so versions that have most rows in common are compared without
    shuffling those.  ``changed_columns`` is NULL for added and removed keys.
    """
    leaf = F.pmod(F.xxhash64(key), F.lit(leaves)).alias("leaf")
    value = F.xxhash64(key, *[x for c in compared for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")  # hashes alone skip NULLs
    sums = [df.select(leaf, F.lit(side).alias("rows"), (value if side > 0 else -value).alias("sum")) for df, side in ((old, -1), (new, 1))]
    differing = F.broadcast(sums[0].union(sums[1]).groupBy("leaf").agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum"))
                            .filter("rows != 0 OR sum != 0").select("leaf"))
    columns = list(dict.fromkeys([*compared, *shown]))
    before, after = (
        df.select(key, leaf, F.struct(*columns).alias(side)).join(differing, "leaf", "left_semi").drop("leaf")
        for df, side in ((old, "old"), (new, "new")))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared]))
    difference = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").otherwise("CHANGED")
    return before.join(after, key, "full").withColumn("difference", difference).select(
        key, "difference", F.when(F.col("difference") == "CHANGED", changed).alias("changed_columns"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("old", "new")],
    ).filter("changed_columns IS NULL OR size(changed_columns) > 0")

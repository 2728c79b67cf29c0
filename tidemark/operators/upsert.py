"""Folding changes into a keyed current-state table (type-1, soft deletes).

``latest_per_key`` keeps each key's newest change; ``merge_upsert`` applies a
batch of such rows to a stored table.  Both use the order of
:mod:`tidemark.functions.ordering`, so any batching or replay of the same
changes converges to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import OFFSET, TS, newest_first, order_key

ROW_NUMBER = "_newest"
INSERTED = "_inserted"
UPDATED = "_updated"
CHANGE_TYPE = "change_type"
REPLACED = "replaced"
INSERT = "INSERT"
UPDATE = "UPDATE"


def latest_per_key(changes: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Each key's newest change, NULL keys excluded (per ``within`` group if given).

    ``row_number() == 1`` over a window lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so a key with millions of
    changes is reduced to one row per input partition before it is moved,
    and a hot key never lands whole in one task.
    """
    w = Window.partitionBy(*within, key).orderBy(*newest_first())
    return (
        changes.filter(F.col(key).isNotNull())
        .withColumn(ROW_NUMBER, F.row_number().over(w))
        .filter(F.col(ROW_NUMBER) == 1)
        .drop(ROW_NUMBER)
    )


def changed_rows(source: DataFrame, target: DataFrame, key: str, broadcast_source: bool = False) -> DataFrame:
    """The rows of ``source`` that ``target`` lacks or has an older change of.

    Both are unique on ``key`` and have the same columns.  ``change_type``
    is INSERT for a new key, else UPDATE with the target's row in
    ``replaced``.  With ``broadcast_source`` (for a source whose size the
    caller has checked) the target is read once and never shuffled.
    """
    keys = source.select(F.col(key).alias("_k"))
    held = target.select(F.col(key).alias("_k"), F.struct(*source.columns).alias(REPLACED))
    held = held.join(F.broadcast(keys) if broadcast_source else keys, "_k", "left_semi")
    newer = order_key(F.col(TS), F.col(OFFSET)) > order_key(F.col(f"{REPLACED}.{TS}"), F.col(f"{REPLACED}.{OFFSET}"))
    return source.join(held, source[key] == held["_k"], "left").filter(F.col(REPLACED).isNull() | newer).select(
        *[source[c] for c in source.columns], F.when(F.col(REPLACED).isNull(), INSERT).otherwise(UPDATE).alias(CHANGE_TYPE), REPLACED)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    with_flags: bool = False,
    broadcast_source: bool = False,
) -> DataFrame:
    """Applies one-row-per-key ``source`` to ``target``.

    * a key only in ``target`` is kept unchanged (there is no delete clause);
    * a key only in ``source`` is inserted, deletes included (tombstones);
    * for a key in both, the source row replaces the target row when its
      ``(source_ts_ms, source_offset)`` is not below the target's, with a
      NULL capture time counting as oldest.

    Rows are chosen whole as structs, never mixed column by column.  With
    ``with_flags`` the result carries ``_inserted`` and ``_updated`` for
    write metrics.  Both sides are unique on ``key``, so no join has hot keys.

    By default this is one full outer join, which shuffles both sides.  With
    ``broadcast_source`` (for a source whose size the caller has checked) the
    target is never shuffled: it streams through a broadcast hash join with
    the source, and the keys to insert are the source keys a broadcast
    semi-join does not find among the target's keys.
    """
    cols = list(columns or target.columns)
    t = target.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_t"))
    s = source.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_s"))
    if broadcast_source:
        kept = t.join(F.broadcast(s), "_k", "left_outer")
        matched = t.select("_k").join(F.broadcast(s.select("_k")), "_k", "left_semi")
        inserts = s.join(F.broadcast(matched), "_k", "left_anti").select(
            "_k", F.lit(None).cast(t.schema["_t"].dataType).alias("_t"), "_s"
        )
        j = kept.unionByName(inserts)
    else:
        j = t.join(s, "_k", "full_outer")
    t_present = F.col("_t").isNotNull()
    s_present = F.col("_s").isNotNull()
    s_order = order_key(F.col(f"_s.{TS}"), F.col(f"_s.{OFFSET}"))
    t_order = order_key(F.col(f"_t.{TS}"), F.col(f"_t.{OFFSET}"))
    take_source = s_present & (~t_present | (s_order >= t_order))
    out = j.select(
        F.coalesce(F.when(take_source, F.col("_s")), F.col("_t")).alias("_row"),
        (s_present & ~t_present).alias(INSERTED),
        (t_present & take_source).alias(UPDATED),
    )
    picked = [F.col(f"_row.{c}").alias(c) for c in cols]
    if with_flags:
        return out.select(*picked, INSERTED, UPDATED)
    return out.select(*picked)


def live_rows(table: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows not soft-deleted; a NULL flag counts as live."""
    return table.filter(~F.col(flag).eqNullSafe(True))


def tombstones(table: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose newest valid change is a delete."""
    return table.filter(F.col(flag).eqNullSafe(True))


def table_preview(table: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending key order, NULL keys first (a top-k).

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-k followed by
    a final merge of ``n`` rows per partition, so nothing is fully sorted.
    """
    return table.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)

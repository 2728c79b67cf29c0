"""The total order of a key's changes.

A change is newer when its capture time ``source_ts_ms`` is greater, with a
NULL capture time counting as older than any value; ties are broken by the
broker offset.  A key always lives in one broker partition, so the offset is
a valid arrival order within a key.  The partition is a last, deterministic
tie-breaker only.

The same order is used by the per-key deduplication and by the merge guard,
so the ledger does not depend on how changes were batched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS = "source_ts_ms"
OFFSET = "source_offset"
PARTITION = "source_partition"


def newest_first(ts: str = TS, offset: str = OFFSET, partition: str = PARTITION) -> list[Column]:
    """Sort expressions that put a key's newest change first."""
    return [F.col(ts).desc_nulls_last(), F.col(offset).desc_nulls_last(), F.col(partition).desc_nulls_last()]


def order_key(ts: Column, offset: Column) -> Column:
    """A struct comparable with ``<``/``>=``; NULL fields compare lowest."""
    return F.struct(ts.alias("ts"), offset.alias("offset"))

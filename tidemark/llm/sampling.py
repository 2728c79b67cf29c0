"""Repeatable samples by hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(share: float, *cols: str) -> Column:
    """Whether a row is in the sample of about ``share`` of all rows, by the full 64-bit hash of ``cols``."""
    return F.lit(True) if share >= 1 else F.xxhash64(*cols) < F.lit(int(share * 2**64) - 2**63)

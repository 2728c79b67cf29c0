"""Type conversions used when conforming captured rows.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never throw on bad input (ANSI mode stays on).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 instant as captured: date, 'T', time to the second, an optional
# fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def to_money(c: Column, dtype: T.DecimalType) -> Column:
    """Double to decimal, rounding half up from the double's shortest text.

    Spark converts a double through its shortest decimal representation, so
    1.005 becomes 1.01 and 0.004 becomes 0.00.  Values too large for the
    type become NULL instead of failing the job.
    """
    return c.try_cast(dtype)


def parse_instant(c: Column) -> Column:
    """Strict ISO-8601 text to a UTC timestamp; NULL when absent or invalid.

    The offset is mandatory, so the result does not depend on the session
    time zone.  Impossible dates such as April 31 give NULL.
    """
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast(T.TimestampType()))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def epoch_millis_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; NULL for NULL and outside the years 1 to 9999."""
    days = F.floor(ms / MILLIS_PER_DAY)
    return F.date_from_unix_date(F.when(days.between(-719_162, 2_932_896), days).try_cast("int"))


def epoch_millis_timestamp(ms: Column) -> Column:
    """Instant of epoch milliseconds; NULL for NULL and outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms))


def utc_timestamp_literal(text: str) -> Column:
    """A timestamp literal; text without a zone is read as UTC."""
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", text):
        text = text + "Z"
    return F.lit(text).cast(T.TimestampType())

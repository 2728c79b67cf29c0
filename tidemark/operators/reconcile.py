"""Comparison of a table rebuilt from its changes with the source's own export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import ChangeTableSpec


def _as_text(spec: ChangeTableSpec, name: str) -> Column:
    """A value in a form that is equal exactly when the value is, whatever the session's time zone."""
    value = F.col(name).cast(spec.conformed_type(name))
    return (F.unix_micros(value) if isinstance(spec.conformed_type(name), T.TimestampType) else value).cast("string")


def _cells(table: DataFrame, spec: ChangeTableSpec, columns: Sequence[str]) -> DataFrame:
    """One row per row and column of the table: ``row_key, column_name, value``."""
    cells = [F.struct(F.lit(c).alias("column_name"), _as_text(spec, c).alias("value")) for c in columns]
    return table.select(F.col(spec.key).alias("row_key"), F.inline(F.array(*cells)))


def reconcile(state: DataFrame, export: DataFrame, spec: ChangeTableSpec, modified: str = "updated_at") -> DataFrame:
    """Differences between ``state`` (one row per key) and ``export`` (keys may repeat).

    A key that only one side has, or that the state has deleted, gives one row
    without a column name.  Otherwise each column but ``modified`` whose value
    no export row of the key holds gives a ``VALUE`` row, and
    ``changed_since_export`` says whether the state is newer than all of them.

    Values are matched on key, column and value together, so the rows of a key
    that the export repeats very often spread over the tasks.
    """
    columns = [c for c in spec.fields if c in export.columns and c not in (spec.key, modified)]
    dated = modified in export.columns and modified in spec.fields
    exported = export.groupBy(F.col(spec.key).alias("row_key")).agg(
        (F.max(modified) if dated else F.lit(None).cast("timestamp")).alias("exported_at"), F.lit(True).alias("in_export"))
    known = state.select(F.col(spec.key).alias("row_key"), "is_deleted", (F.col(modified) if dated else F.lit(None).cast("timestamp")).alias("changed_at"))
    keys = known.join(exported, "row_key", "full_outer")
    missing = keys.withColumn(
        "difference",
        F.when(F.col("is_deleted").isNull(), "MISSING_IN_CHANGES")
        .when(F.col("is_deleted") & F.col("in_export"), "DELETED")
        .when(~F.col("is_deleted") & F.col("in_export").isNull(), "MISSING_IN_EXPORT"),
    ).filter(F.col("difference").isNotNull()).select(
        "row_key", F.lit(None).cast("string").alias("column_name"), "difference", F.lit(False).alias("changed_since_export"))

    ours = _cells(state.filter(~F.col("is_deleted")), spec, columns).alias("s")
    theirs = _cells(export, spec, columns).distinct().alias("e")
    same = (F.col("s.row_key") == F.col("e.row_key")) & (F.col("s.column_name") == F.col("e.column_name")) & F.col("s.value").eqNullSafe(F.col("e.value"))
    later = keys.filter("in_export").select("row_key", F.coalesce(F.col("changed_at") > F.col("exported_at"), F.lit(False)).alias("changed_since_export"))
    values = ours.join(theirs, same, "left_anti").join(later, "row_key").select(
        "row_key", "column_name", F.lit("VALUE").alias("difference"), "changed_since_export")
    return missing.union(values).select(F.lit(spec.name).alias("table_name"), "*")

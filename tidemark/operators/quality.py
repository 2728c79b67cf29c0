"""Data-quality rules, write constraints and source-contract audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_dimension_keys
from tidemark.spec import ChangeTableSpec, Constraint, Rule

REASON = "rejection_reason"


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """One CASE expression: the reason of the first rule that fails, else NULL.

    A rule whose predicate is NULL passes, as SQL ``NOT IN`` does for NULL.
    """
    expr: Column | None = None
    for rule in rules:
        cond = F.coalesce(F.expr(rule.fails), F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def tag_rejections(conformed: DataFrame, spec: ChangeTableSpec) -> DataFrame:
    """Adds ``rejection_reason`` from the spec's ordered rules."""
    return conformed.withColumn(REASON, rejection_reason(spec.rules))


def valid_changes(tagged: DataFrame) -> DataFrame:
    """Rows no rule rejected, without the reason column."""
    return tagged.filter(F.col(REASON).isNull()).drop(REASON)


def rejected_changes(tagged: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rows some rule rejected, stamped with ``quarantined_at``."""
    now = clock if clock is not None else F.current_timestamp()
    return tagged.filter(F.col(REASON).isNotNull()).withColumn("quarantined_at", now)


def _violated(c: Constraint) -> Column:
    # A constraint holds only when its predicate is true; NULL violates it.
    return ~F.coalesce(F.expr(c.holds), F.lit(False))


def enforce_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Makes any write of ``df`` fail if a row breaks a constraint.

    The check is a ``raise_error`` inside the projection that feeds the
    writer, so it costs no extra pass and cannot be skipped by a caller.
    """
    if not constraints:
        return df
    bad: Column | None = None
    for c in constraints:
        case = F.when(_violated(c), F.lit(c.name))
        bad = case if bad is None else F.coalesce(bad, case)
    guard = F.when(bad.isNotNull(), F.raise_error(F.concat(F.lit("CHECK constraint violated: "), bad)))
    first = df.columns[0]
    return df.withColumn(first, F.coalesce(guard.cast(df.schema[first].dataType), F.col(first)))


def constraint_report(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """One row per constraint with the number of rows that break it.

    All counts come from a single aggregate over ``df``.
    """
    counts = df.agg(*[F.count_if(_violated(c)).alias(c.name) for c in constraints])
    stacked = ", ".join(f"'{c.name}', `{c.name}`" for c in constraints)
    return counts.selectExpr(f"stack({len(constraints)}, {stacked}) AS (constraint_name, violations)")


def table_audit(
    table: DataFrame,
    table_name: str,
    key: str | None,
    required: Sequence[str],
    extra: dict[str, Column] | None = None,
    references: dict[str, tuple[str, DataFrame, str]] | None = None,
) -> DataFrame:
    """Counts rows breaking a source table's contract.

    Produces ``(table_name, constraint_name, violations)`` rows, one per
    check, zero counts included:

    * ``duplicate_key``: key values found on more than one row;
    * ``not_null_<column>``: rows where a required column is NULL;
    * each ``extra`` check: rows where its predicate is true;
    * each reference ``name -> (column, parent, parent_key)``: rows whose
      non-NULL column matches no parent key (a ``left_anti`` join).
    """
    checks: dict[str, Column] = {f"not_null_{c}": F.col(c).isNull() for c in required}
    checks.update(extra or {})
    row_counts = table.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    parts: list[DataFrame] = []
    names = list(checks)
    if key is not None:
        dup = (
            table.filter(F.col(key).isNotNull())
            .groupBy(key)
            .count()
            .agg(F.count_if(F.col("count") > 1).alias("duplicate_key"))
        )
        parts.append(dup.selectExpr("'duplicate_key' AS constraint_name", "duplicate_key AS violations"))
    if names:
        stacked = ", ".join(f"'{n}', `{n}`" for n in names)
        parts.append(row_counts.selectExpr(f"stack({len(names)}, {stacked}) AS (constraint_name, violations)"))
    for name, (column, parent, parent_key) in (references or {}).items():
        facts = table.filter(F.col(column).isNotNull()).select(F.col(column).alias(parent_key))
        orphans = join_dimension_keys(facts, parent, parent_key, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("constraint_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "constraint_name",
        F.col("violations").cast("bigint").alias("violations"),
    )

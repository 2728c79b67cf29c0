"""Shards that each match the mixture of sources, by proportional interleaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

BUCKET_ROWS = 10_000


def _places(counts: DataFrame, bucket: str, *within: str) -> DataFrame:
    """``counts`` with the number of rows in earlier buckets (``_before``) and in all (``_all``)."""
    group = Window.partitionBy(*within)
    return counts.withColumn("_before", F.sum("_n").over(group.orderBy(bucket)) - F.col("_n")).withColumn("_all", F.sum("_n").over(group))


def _rank(bucket: list[str], order: list[str]) -> Column:
    return F.col("_before") + F.row_number().over(Window.partitionBy(*bucket).orderBy(*order)) - 1


def interleave(docs: DataFrame, n_shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (from 0 without gaps in each shard).

    Each source's rows are shuffled by a seeded hash of their id and spread
    evenly over the interval from 0 to 1, so any stretch of it holds every
    source in proportion.  All rows in that order are cut into shards whose
    row counts differ by one at most.

    Ranks are counted in buckets of about ``BUCKET_ROWS`` rows, hashed within
    a source and by place afterwards, so no source is ranked in one task.  The
    columns of ``docs`` travel along: pass only those that are needed.  A NULL
    source is a source of its own; rows that repeat an id are placed one after
    another, as are those with a NULL id.  Columns named ``shard`` or ``slot``
    are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*kept).alias("_row"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("_hash"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"))
    total = rows.count()
    bits = max(total // BUCKET_ROWS, 1).bit_length() - 1
    rows = rows.withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long"))

    by_source = _places(rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_n")), "_bucket", "_source")
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / (1 << 20)  # so that small sources don't all start the interval
    spread = materialize(
        rows.join(by_source, ["_source", "_bucket"])
        .withColumn("_place", (_rank(["_source", "_bucket"], ["_hash"]) + offset) / F.col("_all"))
        .select("_row", "_source", "_place", F.floor(F.col("_place") * (1 << bits)).alias("_stretch")), "interleaved")

    by_place = _places(spread.groupBy("_stretch").agg(F.count("*").alias("_n")), "_stretch")
    placed = spread.join(by_place, "_stretch").withColumn("_at", _rank(["_stretch"], ["_place", "_source"]))
    shard = F.expr(f"_at * {n_shards} div {max(total, 1)}")
    return placed.withColumn("shard", shard.cast("int")).select(
        "_row.*", "shard", (F.col("_at") - F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> None:
    """Writes ``docs`` under ``path``, one folder ``shard=<number>`` each, its files in the order of ``slot``.

    A shard is written by as many tasks as its size asks for.
    """
    interleave(docs, n_shards, id_col, source_col, seed).repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot").write.partitionBy("shard").parquet(path)

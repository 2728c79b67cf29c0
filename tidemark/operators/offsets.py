"""Which ranges of broker offsets a table holds and which it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_OFFSETS = 1 << 20
RUN = ["source_partition", "first_offset", "last_offset", "is_lost", "records", "first_timestamp", "last_timestamp"]


def offset_runs(archive: DataFrame, held: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Runs of archived offsets that ``held`` has or lacks throughout, per partition.

    ``archive`` has ``source_partition``, ``source_offset`` and the broker's
    ``timestamp``; ``held`` has the first two.  Copies count once, and offsets
    that the archive lacks are gaps of the broker, which neither end a run nor count.

    Runs are found within chunks of offsets, so a partition is never one
    task's work.  Only the first and the last run of a chunk can go on in
    another one; those, two for each chunk, are then joined per partition.
    """
    place = ["source_partition", "_chunk"]
    ids = archive.select("source_partition", "source_offset", "timestamp", F.lit(False).alias("_held")).union(
        held.select("source_partition", "source_offset", F.lit(None).cast("timestamp"), F.lit(True)))
    offsets = (
        ids.withColumn("_chunk", F.floor(F.col("source_offset") / chunk_offsets))
        .repartition(*place)  # what the next two steps both need
        .groupBy(*place, "source_offset")
        .agg((~F.max("_held")).alias("is_lost"), F.bool_or(~F.col("_held")).alias("_archived"),
             F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
        .filter("_archived")
    )
    within = Window.partitionBy(*place).orderBy("source_offset")
    turned = F.coalesce(F.col("is_lost") != F.lag("is_lost").over(within), F.lit(True))
    runs = (
        offsets.withColumn("_turn", turned.cast("long")).withColumn("_run", F.sum("_turn").over(within))
        .groupBy(*place, "_run", "is_lost")
        .agg(F.min("source_offset").alias("first_offset"), F.max("source_offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
             F.min("_first").alias("first_timestamp"), F.max("_last").alias("last_timestamp"))
        .withColumn("_at_edge", (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(Window.partitionBy(*place))))
    )
    across = Window.partitionBy("source_partition").orderBy("first_offset")
    goes_on = (F.col("is_lost") == F.lag("is_lost").over(across)) & (F.col("_chunk") != F.lag("_chunk").over(across))
    joined = (
        runs.filter("_at_edge").withColumn("_turn", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_turn").over(across))
        .groupBy("source_partition", "_run", "is_lost")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("records").alias("records"),
             F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp"))
    )
    return joined.select(*RUN).union(runs.filter("not _at_edge").select(*RUN))

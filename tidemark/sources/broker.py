"""Change records as a message broker delivers them.

A record has the broker's columns: ``key`` and ``value`` (bytes), ``topic``,
``partition``, ``offset``, ``timestamp`` and ``timestampType``.  Records come
either from a Kafka topic or from Parquet files holding that same layout
(what a broker-to-storage connector lands).  ``(topic, partition, offset)``
identifies a record; rows equal in those columns are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_records(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of landed broker records, optionally for some topics only.

    The topic filter is pushed to the Parquet scan.  Parsing a record costs
    far more than reading it, so a scan with fewer splits than the cluster
    has cores (a few large row groups) is spread round-robin first; a large
    landing already has more splits than cores and is left as it is.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism if the input has fewer splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_topic_batch(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Batch read of a whole Kafka topic, from the earliest offset."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def stream_records(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Streaming read of landed broker records; each new file is read once.

    ``path`` is a directory; ``file_glob`` restricts which file names in it
    are records.  Progress is kept by the query's checkpoint, so a restarted
    query continues with files it has not read.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.parquet(path)
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return df


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming read of a Kafka topic from the earliest offset.

    ``failOnDataLoss`` is off so that a query whose checkpointed offsets
    have been removed by retention continues from the oldest available one.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


# Largest set of duplicated record ids broadcast to split copies from the rest.
BROADCAST_MAX_DUPLICATE_IDS = 2_000_000
RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame, max_broadcast_ids: int = BROADCAST_MAX_DUPLICATE_IDS) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies are equal in every column, so deduplicating them is exact.  They
    are rare, so rather than shuffling every message, the ids that occur
    more than once are found first from a narrow aggregate of the three id
    columns.  When that set is small enough to broadcast (it is counted),
    records outside it pass through without any shuffle and only the
    duplicated ones go through ``distinct``; otherwise everything does.
    """
    dup_ids = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*RECORD_ID)
    n = dup_ids.count()
    if n == 0:
        return records
    if n > max_broadcast_ids:
        return records.distinct()
    dup = F.broadcast(dup_ids)
    unique = records.join(dup, RECORD_ID, "left_anti")
    copies = records.join(dup, RECORD_ID, "left_semi").distinct()
    return unique.unionByName(copies).select(*records.columns)

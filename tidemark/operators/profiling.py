"""Feed profiles and ledger diagnostics.

Every profile counts *records*, identified by ``(topic, partition, offset)``:
exact copies of a record count once, while a re-delivery at a new offset is
a record of its own.  Deduplication happens after projecting to the few
columns a profile needs, so the shuffle moves small rows, and counts use
partial aggregation so hot keys are combined before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conversions import epoch_millis_date, utc_date
from tidemark.functions.envelope import (
    SHAPE_BARE,
    SHAPE_MALFORMED,
    SHAPE_TOMBSTONE,
    SHAPE_WRAPPED,
    decode_utf8,
    envelope_shape,
    evaluate_once,
    parse_variant,
    variant_envelope,
    variant_typed_member,
)
from tidemark.operators.quality import REASON
from tidemark.spec import ChangeTableSpec

NUMERIC_JSON = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def numeric_member(env: Column, member: str) -> Column:
    """A member of a variant object as double if it is a JSON number, else NULL.

    A quoted number is text, not a number, so it gives NULL.
    """
    t = F.schema_of_variant(F.try_variant_get(env, f"$.{member}", "variant"))
    is_number = F.lit(False)
    for name in NUMERIC_JSON:
        is_number = is_number | F.coalesce(t.startswith(name), F.lit(False))
    return F.when(is_number, F.try_variant_get(env, f"$.{member}", "double"))


def _shaped(records: DataFrame) -> DataFrame:
    """Records with their message parsed once (``_v``) and its ``shape``."""
    parsed = evaluate_once(records, _v=parse_variant(F.col("value")))
    return parsed.withColumn("shape", envelope_shape(F.col("value"), F.col("_v")))


def shape_census(records: DataFrame) -> DataFrame:
    """Records per topic and envelope shape (wrapped, bare, tombstone, malformed)."""
    shaped = _shaped(records).select("topic", "partition", "offset", "shape")
    return (
        shaped.distinct()
        .groupBy("topic", "shape")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def operation_counts(records: DataFrame) -> DataFrame:
    """Changes per topic, UTC capture day and operation, for parsable envelopes.

    ``operation`` is the envelope's ``op`` when it is a JSON string;
    ``capture_date`` comes from ``ts_ms`` when it is a JSON number.
    """
    shaped = _shaped(records).filter(F.col("shape").isin(SHAPE_WRAPPED, SHAPE_BARE))
    env = variant_envelope(F.col("_v"))
    profiled = shaped.select(
        "topic",
        "partition",
        "offset",
        variant_typed_member(env, "op", "STRING", "string").alias("operation"),
        epoch_millis_date(F.floor(numeric_member(env, "ts_ms"))).alias("capture_date"),
    )
    return (
        profiled.distinct()
        .groupBy("topic", "capture_date", "operation")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select("topic", "capture_date", "operation", "changes")
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Key and value delivered at two or more offsets of a topic.

    Groups by the value's SHA-256 rather than its bytes, so the shuffle key
    stays 64 characters however large the message.
    """
    ids = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key", F.sha2(F.col("value"), 256).alias("value_sha256")
    )
    groups = (
        ids.distinct()
        .groupBy("topic", "key", "value_sha256")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") >= 2)
    )
    return groups.select(
        "topic",
        decode_utf8(F.col("key")).alias("kafka_key"),
        "value_sha256",
        "copies",
        "first_offset",
        "last_offset",
        "first_seen",
        "last_seen",
    )


def delivery_quality(records: DataFrame) -> DataFrame:
    """Records, exact copies, re-deliveries and shares of bad shapes per topic and UTC broker day.

    A re-delivery counts on its own day.  Their number is that of the day's
    messages less those delivered for the first time, so a message delivered
    very often is only ever a group to aggregate.
    """
    message = F.concat(F.sha2("key", 256), F.sha2("value", 256))  # NULL if either is
    distinct = (
        _shaped(records)
        .select("topic", "partition", "offset", utc_date(F.col("timestamp")).alias("broker_date"), "shape", message.alias("message"))
        .groupBy("topic", "partition", "offset", "broker_date", "shape", "message")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    first = distinct.filter(F.col("message").isNotNull()).groupBy("topic", "message").agg(
        F.min(F.struct("offset", "partition", "broker_date")).alias("first"))
    new = first.groupBy("topic", F.col("first.broker_date").alias("broker_date")).agg(F.count(F.lit(1)).alias("new"))
    daily = distinct.groupBy("topic", "broker_date").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_copies"),
        F.count("message").alias("messages"),
        F.avg((F.col("shape") == SHAPE_MALFORMED).cast("int")).alias("malformed_share"),
        F.avg((F.col("shape") == SHAPE_TOMBSTONE).cast("int")).alias("tombstone_share"),
    )
    return daily.join(new, ["topic", "broker_date"], "left").select(
        "topic", "broker_date", "records", "exact_copies", (F.col("messages") - F.coalesce("new", F.lit(0))).alias("redeliveries"),
        "malformed_share", "tombstone_share")


def json_type(v: Column) -> Column:
    """Name of a variant's JSON type; NULL and JSON null give ``null``."""
    kind = F.schema_of_variant(v)
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
    named = named.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    return F.when(kind.isNull() | (kind == "VOID"), "null").otherwise(F.coalesce(named, F.lit("number")))


def image_fields(records: DataFrame, specs: Sequence[ChangeTableSpec]) -> DataFrame:
    """Fields that row images carry, by JSON type, with how often and since when.

    A record's image is its after image, or its before image if there is no
    other.  ``is_known`` tells whether one of ``specs`` reads the field.
    """
    parsed = evaluate_once(records, _v=parse_variant(F.col("value")))
    env = variant_envelope(F.col("_v"))
    members = F.coalesce(*[F.try_variant_get(env, f"$.{side}", "map<string,variant>") for side in ("after", "before")])
    fields = F.transform(F.map_entries(members), lambda e: F.struct(e["key"].alias("field_name"), json_type(e["value"]).alias("json_type")))
    found = parsed.select("topic", "partition", "offset", "timestamp", fields.alias("fields")).distinct()
    known = F.lit(False)
    for spec in specs:
        known = known | ((F.col("topic") == spec.topic) & F.col("field_name").isin(spec.fields))
    return (
        found.select("topic", "timestamp", F.inline("fields"))
        .groupBy("topic", "field_name", "json_type")
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .withColumn("is_known", known)
    )


def timestamp_ties(valid: DataFrame, key: str) -> DataFrame:
    """Keys whose valid changes share a capture millisecond.

    ``valid`` must hold one row per record.  The broker offset decides such
    ties, so the largest offset is the winner.
    """
    return (
        valid.filter(F.col(key).isNotNull() & F.col("source_ts_ms").isNotNull())
        .groupBy(key, "source_ts_ms")
        .agg(F.count(F.lit(1)).alias("changes"), F.max("source_offset").alias("winner_offset"))
        .filter(F.col("changes") >= 2)
    )


def late_changes(valid: DataFrame, key: str, rows_per_chunk: int = 100_000) -> DataFrame:
    """Valid changes that arrived after a newer change to the same key.

    A record is late when an earlier offset of its key carries a greater
    capture time (NULL counts as smallest); ``newer_ts_ms`` is the greatest
    such capture time.  This is a running maximum in offset order per key.

    To keep a key with millions of changes from landing in one task, offsets
    are cut into chunks of ``rows_per_chunk``; offsets are unique within a
    broker partition, so that bounds a chunk's rows.  The running maximum is
    taken inside each chunk, the chunks' maxima are carried forward over a
    small per-key table of chunks, and the two are combined.
    """
    rows = valid.filter(F.col(key).isNotNull()).select(key, "source_offset", "source_ts_ms", "cdc_operation")
    chunked = rows.withColumn("_chunk", F.floor(F.col("source_offset") / rows_per_chunk))

    in_chunk = Window.partitionBy(key, "_chunk").orderBy("source_offset").rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_prior_in_chunk", F.max("source_ts_ms").over(in_chunk))

    chunk_max = chunked.groupBy(key, "_chunk").agg(F.max("source_ts_ms").alias("_chunk_max"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("_prior_chunks", F.max("_chunk_max").over(before)).drop("_chunk_max")

    joined = chunked.join(carry, [key, "_chunk"])
    newer = F.greatest(F.col("_prior_in_chunk"), F.col("_prior_chunks"))
    is_late = newer.isNotNull() & (F.col("source_ts_ms").isNull() | (newer > F.col("source_ts_ms")))
    return joined.filter(is_late).select(
        key, "source_offset", "source_ts_ms", "cdc_operation", newer.alias("newer_ts_ms")
    )


def stale_rows(ledger: DataFrame, tagged: DataFrame, key: str) -> DataFrame:
    """Ledger rows held back because a newer change to the key was rejected.

    The greatest rejected change per key is found with a partial aggregate
    before joining, so both join sides are unique on the key and a hot key
    costs one row; neither side is broadcast, as both grow with the feed.  If that greatest rejected change is above the ledger
    row, it is also the greatest of those above it.
    """
    rejected = (
        tagged.filter(F.col(REASON).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.struct("source_ts_ms", "source_offset", F.col(REASON).alias("reason"))).alias("_r")
        )
    )
    held = ledger.select(key, F.struct("source_ts_ms", "source_offset").alias("_l"))
    j = held.join(rejected.hint("merge"), key)
    above = F.struct(F.col("_r.source_ts_ms"), F.col("_r.source_offset")) > F.struct(
        F.col("_l.source_ts_ms"), F.col("_l.source_offset")
    )
    return j.filter(above).select(
        key,
        F.col("_l.source_ts_ms").alias("ledger_ts_ms"),
        F.col("_l.source_offset").alias("ledger_offset"),
        F.col("_r.source_ts_ms").alias("rejected_ts_ms"),
        F.col("_r.source_offset").alias("rejected_offset"),
        F.col("_r.reason").alias("rejection_reason"),
    )


def rejections_by_day(rejected: DataFrame) -> DataFrame:
    """Rejected records per UTC capture day and reason."""
    return (
        rejected.withColumn("capture_date", epoch_millis_date(F.col("source_ts_ms")))
        .groupBy("capture_date", REASON)
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def capture_lag(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay from capture (envelope ``ts_ms``) to broker append, per topic and day.

    Over distinct records with a numeric ``ts_ms``: count, median, 95th
    percentile and maximum lag in milliseconds, per topic and UTC day of the
    broker timestamp.  Percentiles come from a mergeable sketch
    (``percentile_approx``), so each group is combined map-side and no group
    is ever held whole.
    """
    shaped = _shaped(records).filter(F.col("shape").isin(SHAPE_WRAPPED, SHAPE_BARE))
    env = variant_envelope(F.col("_v"))
    ts = F.floor(numeric_member(env, "ts_ms"))
    lagged = (
        shaped.select("topic", "partition", "offset", "timestamp", ts.alias("ts_ms"))
        .filter(F.col("ts_ms").isNotNull())
        .distinct()
        .select(
            "topic",
            utc_date(F.col("timestamp")).alias("broker_date"),
            (F.unix_millis(F.col("timestamp")) - F.col("ts_ms")).alias("lag_ms"),
        )
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.95], accuracy)
    return (
        lagged.groupBy("topic", "broker_date")
        .agg(F.count(F.lit(1)).alias("changes"), q.alias("_q"), F.max("lag_ms").alias("lag_max_ms"))
        .select(
            "topic", "broker_date", "changes",
            F.col("_q")[0].alias("lag_p50_ms"), F.col("_q")[1].alias("lag_p95_ms"), "lag_max_ms",
        )
    )


def recovered_rejections(ledger: DataFrame, tagged: DataFrame, key: str) -> DataFrame:
    """Rejected changes the ledger has moved past: a newer valid change won.

    One row per rejected record of a key whose ledger row is above it in the
    change order.  Both sides grow with the feed, so neither is broadcast,
    however small Spark judges it.  The ledger side is unique per key; a hot
    key's rejects are spread by adaptive execution's skew-join split.
    """
    rejected = tagged.filter(F.col(REASON).isNotNull() & F.col(key).isNotNull()).select(
        key,
        F.col("source_offset").alias("rejected_offset"),
        F.col("source_ts_ms").alias("rejected_ts_ms"),
        REASON,
    )
    held = ledger.select(
        key, F.col("source_offset").alias("recovered_by_offset"), F.col("source_ts_ms").alias("recovered_by_ts_ms")
    )
    j = rejected.join(held.hint("merge"), key)
    newer = F.struct(F.col("recovered_by_ts_ms"), F.col("recovered_by_offset")) > F.struct(
        F.col("rejected_ts_ms"), F.col("rejected_offset")
    )
    return j.filter(newer).select(
        key, "rejected_offset", "rejected_ts_ms", REASON, "recovered_by_offset", "recovered_by_ts_ms"
    )


def refund_latency(valid: DataFrame, key: str, accuracy: int = 10_000) -> DataFrame:
    """Time from a transaction's first settlement to its first refund.

    Over valid changes with a capture time: per key, the earliest
    ``SETTLED`` change and the earliest ``REFUNDED`` change (with the
    refund's merchant); keys refunded at or after settling count.  Grouped
    by merchant and UTC day of the refund: count, median, 95th percentile
    and maximum latency in hours.  Per-key minimums are partial aggregates,
    so a key changed millions of times is combined before it moves.
    """
    status = F.col("status")
    per_key = (
        valid.filter(F.col(key).isNotNull() & F.col("source_ts_ms").isNotNull())
        .groupBy(key)
        .agg(
            F.min(F.when(status == "SETTLED", F.col("source_ts_ms"))).alias("_settled_ms"),
            F.min(F.when(status == "REFUNDED", F.struct("source_ts_ms", "source_offset", "merchant_id"))).alias("_r"),
        )
        .filter(F.col("_r").isNotNull() & (F.col("_r.source_ts_ms") >= F.col("_settled_ms")))
        .select(
            F.col("_r.merchant_id").alias("merchant_id"),
            epoch_millis_date(F.col("_r.source_ts_ms")).alias("refund_date"),
            ((F.col("_r.source_ts_ms") - F.col("_settled_ms")) / 3_600_000.0).alias("_hours"),
        )
    )
    q = F.percentile_approx("_hours", [0.5, 0.95], accuracy)
    return per_key.groupBy("merchant_id", "refund_date").agg(
        F.count(F.lit(1)).alias("refunds"),
        q[0].alias("latency_p50_hours"),
        q[1].alias("latency_p95_hours"),
        F.max("_hours").alias("latency_max_hours"),
    )

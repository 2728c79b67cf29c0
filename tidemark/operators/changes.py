"""From broker records to the raw log, and from the raw log to typed rows.

``raw_log`` is what the ingest job appends: the record decoded and its
envelope parsed, every record kept, malformed ones included.  ``conform``
turns raw-log rows into typed rows of a spec's table, one per change.
Both are plain projections, so they work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.conversions import parse_instant, to_money, utc_date
from tidemark.functions.envelope import choose_envelope, decode_utf8, evaluate_once, parse_message
from tidemark.spec import ChangeTableSpec

RAW_LOG_COLUMNS = (
    "kafka_key",
    "cdc_operation",
    "source_ts_ms",
    "before_image",
    "after_image",
    "raw_json",
    "ingested_at",
    "ingest_date",
    "source_partition",
    "source_offset",
)

META_COLUMNS = ("ingested_at", "source_partition", "source_offset")


def raw_log_schema(spec: ChangeTableSpec) -> T.StructType:
    """Schema of the raw log for a spec, in column order."""
    s = T.StringType()
    return T.StructType(
        [
            T.StructField("kafka_key", s),
            T.StructField("cdc_operation", s),
            T.StructField("source_ts_ms", T.LongType()),
            T.StructField("before_image", spec.image),
            T.StructField("after_image", spec.image),
            T.StructField("raw_json", s),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("ingest_date", T.DateType()),
            T.StructField("source_partition", T.IntegerType()),
            T.StructField("source_offset", T.LongType()),
        ]
    )


def conformed_schema(spec: ChangeTableSpec) -> T.StructType:
    """Schema of conformed changes, and so of the table kept from them."""
    return T.StructType(
        [
            T.StructField("cdc_operation", T.StringType()),
            T.StructField("source_ts_ms", T.LongType()),
            *[T.StructField(name, spec.conformed_type(name)) for name in spec.fields if name not in spec.added],
            T.StructField("is_deleted", T.BooleanType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("source_partition", T.IntegerType()),
            T.StructField("source_offset", T.LongType()),
            *[T.StructField(name, spec.conformed_type(name)) for name in spec.added],
        ]
    )


def _with_envelope(rows: DataFrame, spec: ChangeTableSpec) -> DataFrame:
    """Adds ``_env``, parsed from ``raw_json`` once per row."""
    message = evaluate_once(rows, _message=parse_message(F.col("raw_json"), spec.image))
    return evaluate_once(message, _env=choose_envelope(F.col("_message"), spec.image))


def raw_log(records: DataFrame, spec: ChangeTableSpec, clock: Column | None = None) -> DataFrame:
    """Decodes and parses broker records into raw-log rows.

    ``clock`` is the processing time (``current_timestamp()`` by default);
    tests pass a literal.  The JSON is parsed once per record, however many
    parsed fields later filters refer to.
    """
    now = clock if clock is not None else F.current_timestamp()
    decoded = records.select(
        decode_utf8(F.col("key")).alias("kafka_key"),
        decode_utf8(F.col("value")).alias("raw_json"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    return _with_envelope(decoded, spec).select(
        "kafka_key",
        F.col("_env.op").alias("cdc_operation"),
        F.col("_env.ts_ms").alias("source_ts_ms"),
        F.col("_env.before").alias("before_image"),
        F.col("_env.after").alias("after_image"),
        "raw_json",
        now.alias("ingested_at"),
        utc_date(now).alias("ingest_date"),
        "source_partition",
        "source_offset",
    )


def read_images_again(raw: DataFrame, spec: ChangeTableSpec) -> DataFrame:
    """Raw-log rows with both images as ``spec`` has them, for rows that were ingested under an earlier one."""
    images = {"before_image": F.col("_env.before"), "after_image": F.col("_env.after")}
    return _with_envelope(raw, spec).select(*[images.get(c, F.col(c)).alias(c) for c in raw.columns])


def resolve_image_field(name: str) -> Column:
    """The after-image value, else the before-image value, field by field."""
    return F.coalesce(F.col(f"after_image.{name}"), F.col(f"before_image.{name}"))


def resolve_whole_image(name: str) -> Column:
    """The field of the after image if there is one, else of the before image.

    For tables whose columns may legitimately become NULL: an update to NULL
    is kept instead of falling back to the old value.
    """
    return F.when(F.col("after_image").isNotNull(), F.col(f"after_image.{name}")).otherwise(
        F.col(f"before_image.{name}")
    )


def conform(raw: DataFrame, spec: ChangeTableSpec, meta: tuple[str, ...] = META_COLUMNS,
            whole_image: bool = False) -> DataFrame:
    """Typed rows: image resolution, money and time conversion.

    By default each field comes from the after image, else the before image,
    so a delete (which carries its values in the before image) keeps them;
    ``whole_image`` takes one image whole instead, as the spec's added fields
    always do.  ``is_deleted`` is true exactly when the operation is ``d``; a
    NULL operation is an upsert.  Text columns are kept verbatim.
    """

    def typed(name: str) -> Column:
        v = resolve_whole_image(name) if whole_image or name in spec.added else resolve_image_field(name)
        if name in spec.money:
            v = to_money(v, spec.money[name])
        elif name in spec.timestamps:
            v = parse_instant(v)
        return v.alias(name)

    return raw.select(
        "cdc_operation", "source_ts_ms", *[typed(name) for name in spec.fields if name not in spec.added],
        F.col("cdc_operation").eqNullSafe("d").alias("is_deleted"), *meta, *[typed(name) for name in spec.added])


def inspect_raw_log(raw: DataFrame, spec: ChangeTableSpec) -> DataFrame:
    """Operation, after-image key, amount and status, and arrival date.

    Deletes and malformed records have no after image, so those show NULL.
    """
    picks = [F.col("cdc_operation"), F.col(f"after_image.{spec.key}").alias(spec.key)]
    for name in ("amount", "status"):
        if name in spec.fields:
            picks.append(F.col(f"after_image.{name}").alias(name))
    picks.append(F.col("ingest_date"))
    return raw.select(*picks)

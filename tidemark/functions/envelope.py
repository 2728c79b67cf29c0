"""Column functions for change envelopes delivered as JSON text.

A capture connector may deliver an envelope bare, ``{"before", "after",
"op", "ts_ms", ...}``, or wrapped with its schema, ``{"schema": ...,
"payload": ENVELOPE}``.  Both are read with one declared schema so that the
parse stays inside Spark's JSON reader (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes and no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

SHAPE_WRAPPED = "wrapped"
SHAPE_BARE = "bare"
SHAPE_TOMBSTONE = "tombstone"
SHAPE_MALFORMED = "malformed"


def envelope_schema(image: T.StructType) -> T.StructType:
    """The change envelope for a row image: before, after, op and ts_ms.

    Text members are declared as variants, because Spark's JSON reader puts
    any JSON value into a string column; :func:`choose_envelope` then keeps
    those that are JSON strings.
    """
    read_as = T.StructType(
        [T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in image.fields]
    )
    return T.StructType(
        [
            T.StructField("before", read_as, True),
            T.StructField("after", read_as, True),
            T.StructField("op", T.VariantType(), True),
            T.StructField("ts_ms", T.LongType(), True),
        ]
    )


def message_schema(image: T.StructType) -> T.StructType:
    """Accepts both shapes: a ``payload`` member and the bare members."""
    env = envelope_schema(image)
    return T.StructType([T.StructField("payload", env, True), *env.fields])


def wrap_json(text: Column) -> Column:
    """JSON text as the only element of an array inside a complete object.

    Spark's parsers stop after the first JSON value.  Inside the wrapper,
    text after that value breaks the object or adds an element, so both show.
    """
    return F.concat(F.lit('{"message":['), F.coalesce(text, F.lit("")), F.lit('],"complete":true}'))


def decode_utf8(c: Column) -> Column:
    """Binary to text; invalid UTF-8 sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(c.cast("string"))


def parse_message(text: Column, image: T.StructType) -> Column:
    """Parses JSON text with :func:`message_schema`, still in its wrapper.

    A member of the wrong JSON type (a quoted number where a number belongs)
    yields NULL for that member only.
    """
    wrapper = T.StructType(
        [T.StructField("message", T.ArrayType(message_schema(image))), T.StructField("complete", T.BooleanType())]
    )
    return F.from_json(wrap_json(text), wrapper, JSON_OPTIONS)


def json_string(v: Column) -> Column:
    """The text of a variant that is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def choose_envelope(parsed: Column, image: T.StructType) -> Column:
    """The ``payload`` member when it is an object, else the top-level object.

    ``parsed`` is :func:`parse_message` of the text.  Every field is NULL
    unless the text is exactly one JSON object.
    """
    whole = parsed["complete"] & (F.size(parsed["message"]) == 1)
    message = F.get(parsed["message"], F.when(whole, F.lit(0)))
    wrapped = message["payload"].isNotNull()

    def member(name: str) -> Column:
        return F.when(wrapped, message["payload"][name]).otherwise(message[name])

    def row_image(name: str) -> Column:
        value = member(name)
        fields = [
            (json_string(value[f.name]) if f.dataType == T.StringType() else value[f.name]).alias(f.name)
            for f in image.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))

    return F.struct(
        row_image("before").alias("before"),
        row_image("after").alias("after"),
        json_string(member("op")).alias("op"),
        member("ts_ms").alias("ts_ms"),
    )


def parse_variant(value: Column) -> Column:
    """Message bytes as a variant; NULL unless they are exactly one JSON value."""
    parsed = F.try_parse_json(wrap_json(decode_utf8(value)))
    single = F.try_variant_get(parsed, "$.message[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(parsed, "$.message[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when a variant holds a JSON object, never NULL.

    Casting to a map is cheap and fails (to NULL) for anything but an
    object, unlike deriving the value's full schema.
    """
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def envelope_shape(value: Column, parsed: Column) -> Column:
    """Classifies a message as wrapped, bare, tombstone or malformed.

    ``parsed`` is :func:`parse_variant` of ``value``.  The variant tells
    member presence and JSON types apart (a ``payload`` that is JSON null is
    present but not an object).
    """
    payload = F.try_variant_get(parsed, "$.payload", "variant")
    payload_is_object = F.try_variant_get(parsed, "$.payload", "map<string,variant>").isNotNull()
    has_op = F.try_variant_get(parsed, "$.op", "variant").isNotNull()
    top = is_object(parsed)
    return (
        F.when(value.isNull(), F.lit(SHAPE_TOMBSTONE))
        .when(top & payload_is_object, F.lit(SHAPE_WRAPPED))
        .when(top & payload.isNull() & has_op, F.lit(SHAPE_BARE))
        .otherwise(F.lit(SHAPE_MALFORMED))
    )


def variant_envelope(parsed: Column) -> Column:
    """The envelope of a parsed message: its object ``payload``, else itself."""
    payload = F.try_variant_get(parsed, "$.payload", "variant")
    return F.when(is_object(payload), payload).otherwise(parsed)


def variant_typed_member(env: Column, member: str, json_type: str, to: str) -> Column:
    """A member of a variant object if it has the given JSON type, else NULL.

    ``json_type`` is the prefix of :func:`schema_of_variant` output, e.g.
    ``STRING`` or ``BIGINT``.
    """
    m = F.try_variant_get(env, f"$.{member}", "variant")
    return F.when(
        F.schema_of_variant(m).startswith(json_type), F.try_variant_get(env, f"$.{member}", to)
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected
    expressions, so a predicate on three parsed fields would run the JSON
    parser three more times inside the scan's filter.  Producing the columns
    from a one-row generator (``inline`` of a one-element array) keeps them
    above that point: predicates on them cannot move below the generator.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))

"""Payload bytes to text, typed events, field text, keys and validation status.

All of these are Spark SQL expressions (``from_json``, ``json_object_keys``,
``is_valid_utf8``), so they run inside whole-stage code generation and never
fail on a bad payload: malformed input gives nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.schema import EVENT_SCHEMA, EVENT_TEXT_SCHEMA

_JSON_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}

# Date and time of day of an event-time text, before any zone.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out a single time per row."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _object(value: Column | str, schema: T.StructType) -> Column:
    """The payload as a struct if it is exactly one JSON object, else null.

    A JSON reader stops after the first value it meets, so the payload is read
    as the only item of a list that more text follows: whatever stands behind
    the object breaks the list or adds to it. The reader decodes the bytes
    itself, replacing invalid UTF-8 with U+FFFD.
    """
    listed = F.concat(F.lit('{"items":['), _col(value).cast("string"), F.lit('],"end":0}'))
    whole = T.StructType([T.StructField("items", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    return once(
        F.from_json(listed, whole, _JSON_OPTIONS),
        lambda read: F.when((F.size(read["items"]) == 1) & read["end"].isNotNull(), F.get(read["items"], 0)),
    )


def _field(value: Column | str, name: str, kind: T.DataType) -> Column:
    """One field of the payload, null unless it is of the given JSON type."""
    return F.from_json(_col(value).cast("string"), T.StructType([T.StructField(name, kind)]), _JSON_OPTIONS)[name]


def _event_time(text: Column, value: Column | str) -> Column:
    """The event time from its text; only digits that are a JSON number count as epoch seconds."""
    return (
        F.when(text.rlike(TIME_PATTERN + r"(Z|[+-]\d{2}:\d{2})\z"), text.try_cast("timestamp"))
        .when(text.rlike(TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")).try_cast("timestamp"))
        .when(text.rlike(r"^-?\d{1,12}\z"), F.timestamp_seconds(_field(value, "shopping_timestamp", T.LongType())))
    )


def parse_payload(value: Column | str, fields: list[str] | None = None) -> Column:
    """The five typed event fields (or the named subset) as a struct.

    Field names match exactly (case-sensitive) and other keys are ignored;
    single-quoted strings and white space around the object are accepted.
    A JSON string field keeps its text, any other JSON value gives its
    compact JSON text. ``shopping_timestamp`` accepts ISO-8601 with 'T' or
    a space, an optional fraction of up to six digits and an optional zone
    (UTC when absent), or a JSON integer of epoch seconds; anything else
    nulls that field alone. A null, empty, cut-off or non-object payload, or
    one with text after the object, gives a null struct.

    Parsing is the costly step of most queries, and Spark does not narrow
    the schema through a de-duplication, so callers that need only some
    fields name them here.
    """
    names = fields or EVENT_SCHEMA.fieldNames()

    def typed(event: Column) -> Column:
        columns = [_event_time(event[n], value) if n == "shopping_timestamp" else event[n] for n in names]
        return F.when(event.isNotNull(), F.struct(*(c.alias(n) for c, n in zip(columns, names))))

    return once(parse_payload_text(value, names), typed)


def parse_payload_text(value: Column | str, fields: list[str] | None = None) -> Column:
    """Named fields looked up in any JSON object, all as text, never typed."""
    schema = (
        EVENT_TEXT_SCHEMA
        if fields is None
        else T.StructType([T.StructField(f, T.StringType()) for f in fields])
    )
    return _object(value, schema)


def payload_keys(value: Column | str) -> Column:
    """Top-level keys of a payload that is one JSON object, else null."""
    return F.when(is_json_object(value), F.json_object_keys(decode_payload(value)))


def is_json_object(value: Column | str) -> Column:
    return parse_payload_text(value, ["shopping_timestamp"]).isNotNull()


def payload_status(value: Column | str) -> Column:
    """Why a payload is unusable, or 'ok'; the first rule that applies wins."""
    v = _col(value)

    def judge(event: Column) -> Column:
        return (
            F.when(v.isNull(), F.lit("null_payload"))
            .when(F.length(v) == 0, F.lit("empty_payload"))
            .when(event.isNull(), F.lit("not_json_object"))
            .when(event["shopping_timestamp"].isNull(), F.lit("missing_time"))
            .when(_event_time(event["shopping_timestamp"], v).isNull(), F.lit("bad_time"))
            .when(event["action_type"].isNull(), F.lit("missing_action"))
            .when(~F.is_valid_utf8(v.cast("string")), F.lit("invalid_utf8"))
            .otherwise(F.lit("ok"))
        )

    return once(parse_payload_text(v, ["shopping_timestamp", "action_type"]), judge)


# Shapes of the event-time text; Y, M, D, H, S and f are digits.
TIME_FORM_PATTERNS = (
    ("iso_z_fraction", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"),
    ("iso_z", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
    ("iso_offset", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$"),
    ("space_no_zone", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"),
)


def time_form(value: Column | str) -> Column:
    """The shape of the payload's event-time field, told apart by shape only."""
    v = _col(value)

    def shape(event: Column) -> Column:
        text = event["shopping_timestamp"]
        # The reader also takes strings such as "NaN" for numbers.
        is_number = text.rlike(r"^-?\d") & _field(v, "shopping_timestamp", T.DoubleType()).isNotNull()
        has_key = F.array_contains(F.json_object_keys(decode_payload(v)), "shopping_timestamp")
        form = F.when(event.isNull(), F.lit("no_object")).when(
            text.isNull(), F.when(has_key, F.lit("null")).otherwise(F.lit("missing"))
        )
        for name, pattern in TIME_FORM_PATTERNS:
            form = form.when(text.rlike(pattern), F.lit(name))
        return form.when(is_number, F.lit("number")).otherwise(F.lit("other_text"))

    return once(parse_payload_text(v, ["shopping_timestamp"]), shape)


def encode_event_json(
    shopping_timestamp: Column | str = "shopping_timestamp",
    action_type: Column | str = "action_type",
    target: Column | str = "target",
    value: Column | str = "value",
    url: Column | str = "url",
) -> Column:
    """Canonical JSON text of an event: five keys in order, nulls kept, and
    the time in UTC with six fraction digits and a 'Z'."""
    return F.to_json(
        F.struct(
            _col(shopping_timestamp).cast("timestamp").alias("shopping_timestamp"),
            _col(action_type).cast("string").alias("action_type"),
            _col(target).cast("string").alias("target"),
            _col(value).cast("string").alias("value"),
            _col(url).cast("string").alias("url"),
        ),
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
            "timeZone": "UTC",
        },
    )


def encode_event_bytes(*cols: Column | str) -> Column:
    """Canonical JSON payload as UTF-8 bytes, ready for a topic sink."""
    return encode_event_json(*cols).cast("binary")

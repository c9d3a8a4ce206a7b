"""Records to shopping events: de-duplication, parsing, stamping, encoding
and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.config import SHOPPING_TOPICS
from shoptrail.functions.payload import (
    decode_payload,
    encode_event_json,
    parse_payload,
    parse_payload_text,
)
from shoptrail.schema import EVENT_FIELDS, RECORD_KEY
from shoptrail.sources.topics import on_topics


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing the key are identical re-exports, so any one is kept. The
    shuffle is hashed on all three key columns, so a hot topic partition
    still spreads over every reducer.
    """
    return records.dropDuplicates(RECORD_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Record payloads as text, every other record column dropped."""
    return records.select(decode_payload("value").alias("value"))


def parse_records(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Each record with its five typed event fields (or the named ones),
    flattened.

    The record's own ``value`` bytes are dropped before the event's
    ``value`` field is lifted, since the name is used twice.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        parse_payload("value", fields).alias("event"),
    ).select("topic", "partition", "offset", "timestamp", "event.*")


def shopping_events(
    records: DataFrame,
    topics: list[str] | tuple[str, ...] = SHOPPING_TOPICS,
    dedupe: bool = True,
    fields: list[str] | None = None,
) -> DataFrame:
    """Distinct records of the shopping topics, parsed (all five event
    fields, or only the named ones).

    Parsing runs before the de-duplication shuffle so that only the parsed
    columns a query uses travel through it, not the payload bytes.
    """
    parsed = parse_records(on_topics(records, topics), fields)
    return distinct_records(parsed) if dedupe else parsed


def events_table(events: DataFrame) -> DataFrame:
    """The typed events table: record key plus the five event fields."""
    return events.select(*RECORD_KEY, *EVENT_FIELDS)


def stamp_events(actions: DataFrame, time_col: str | Column | None = None) -> DataFrame:
    """Shopping events from action fields plus an event time.

    With ``time_col`` the caller's time is kept unchanged; without it every
    row of one batch gets the single stamping time of that batch.
    """
    stamp = F.current_timestamp() if time_col is None else (
        F.col(time_col) if isinstance(time_col, str) else time_col
    )
    keep = [c for c in actions.columns if c not in EVENT_FIELDS]
    if isinstance(time_col, str) and time_col in keep:
        keep.remove(time_col)
    return actions.select(
        *keep,
        stamp.cast("timestamp").alias("shopping_timestamp"),
        "action_type",
        "target",
        "value",
        "url",
    )


def encode_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Events as canonical JSON payload text (microseconds and nulls kept)."""
    keep = keep or [c for c in events.columns if c not in EVENT_FIELDS]
    return events.select(*keep, encode_event_json().alias("payload"))


def extract_fields(records: DataFrame, fields: list[str]) -> DataFrame:
    """Named fields looked up in any JSON payload, beside the topic; an
    absent field is null and nothing is typed."""
    return records.select(
        *[c for c in records.columns if c != "value"],
        parse_payload_text("value", fields).alias("f"),
    ).select(*[c for c in records.columns if c != "value"], "f.*")


# Labels of the rendered event block, each followed by its field's text.
RECORD_LABELS = (
    ("Shopping_Timestamp    : ", "shopping_timestamp"),
    ("Action_Type  : ", "action_type"),
    ("Target       : ", "target"),
    ("Value        : ", "value"),
    ("URL          : ", "url"),
)


def record_text(topic: Column | str, value: Column | str) -> Column:
    """A topic header and five labelled lines, joined by line feeds.

    Fields are looked up by exact lower-case name and shown as sent; a
    missing key, JSON null or unreadable payload shows 'None'.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    f = parse_payload_text(value)
    lines = [F.concat(F.lit("--- Event from topic: "), F.coalesce(t, F.lit("None")), F.lit(" ---"))]
    for label, name in RECORD_LABELS:
        lines.append(F.concat(F.lit(label), F.coalesce(f.getField(name), F.lit("None"))))
    return F.concat_ws("\n", *lines)


def format_records(records: DataFrame) -> DataFrame:
    """Each record rendered as a labelled text block."""
    return records.select(*RECORD_KEY, record_text("topic", "value").alias("text"))


# DuckDB statement of the de-duplicated records.
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
FROM topic_records
"""

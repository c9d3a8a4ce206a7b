"""Schemas of topic records, shopping events and window counts."""

from pyspark.sql import types as T

# A message as read from a topic (or from an export of one).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A consumer group's commit of the next offset to read.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]

EVENT_FIELDS = ["shopping_timestamp", "action_type", "target", "value", "url"]

# The fixed five-field event schema applied on read.
EVENT_SCHEMA = T.StructType(
    [T.StructField("shopping_timestamp", T.TimestampType())]
    + [T.StructField(n, T.StringType()) for n in EVENT_FIELDS[1:]]
)

# The same fields, never typed: every field as text.
EVENT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in EVENT_FIELDS])

WINDOW_COUNT_COLUMNS = ["window_start", "window_end", "action_type", "event_count"]

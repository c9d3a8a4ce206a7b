"""Traffic reports over topic records and parsed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.payload import parse_payload, parse_payload_text
from shoptrail.functions.text import url_host

# Minutes of history behind a burst baseline, and the burst thresholds.
BURST_HISTORY_MINUTES = 60
BURST_MIN_EVENTS = 50
BURST_FACTOR = 10.0


def topic_action_matrix(events: DataFrame) -> DataFrame:
    """Records per topic and action exactly as parsed; null is a group."""
    return events.groupBy("topic", "action_type").agg(F.count(F.lit(1)).alias("record_count"))


TOPIC_ACTION_LEVELS = {0: "day_topic_action", 1: "day_topic", 3: "day", 7: "all"}


def action_topic_rollup(events: DataFrame) -> DataFrame:
    """Daily counts per topic and action with day-topic, day and overall
    subtotals.

    The finest level is aggregated first; the rollup's row expansion then
    runs over that small result instead of over every event. ``grouping_id``
    tells subtotal rows from a real null action.
    """
    fine = (
        events.filter(F.col("shopping_timestamp").isNotNull())
        .select(F.to_date("shopping_timestamp").alias("day"), "topic", "action_type")
        .groupBy("day", "topic", "action_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    level = F.create_map(*[x for k, v in TOPIC_ACTION_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return (
        fine.rollup("day", "topic", "action_type")
        .agg(F.sum("n").alias("event_count"), F.grouping_id().alias("gid"))
        .select(
            level[F.col("gid")].alias("level"),
            "day",
            "topic",
            "action_type",
            F.col("event_count").cast("bigint").alias("event_count"),
        )
    )


def ingest_rate_per_minute(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records and payload bytes per topic and publish minute. Sizes are
    taken before the de-duplication shuffle, so payload bytes never cross
    it."""
    sized = records.select("topic", "partition", "offset", "timestamp", F.length("value").alias("size"))
    if dedupe:
        sized = sized.dropDuplicates(["topic", "partition", "offset"])
    return (
        sized.groupBy("topic", F.date_trunc("minute", "timestamp").alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        )
    )


def topic_partition_skew(records: DataFrame) -> DataFrame:
    """Records per topic partition with the partition's share of its topic."""
    per_partition = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_publish"),
        F.max("timestamp").alias("last_publish"),
    )
    topic_total = F.sum("record_count").over(Window.partitionBy("topic"))
    return per_partition.select(
        "topic",
        "partition",
        "record_count",
        (F.col("record_count") / topic_total).alias("share"),
        "first_offset",
        "last_offset",
        "first_publish",
        "last_publish",
    )


def url_host_counts(events: DataFrame) -> DataFrame:
    """Events per day and lower-cased page host."""
    return (
        events.filter(F.col("shopping_timestamp").isNotNull() & F.col("url").isNotNull())
        .select(F.to_date("shopping_timestamp").alias("day"), url_host("url").alias("host"))
        .filter(F.col("host").isNotNull())
        .groupBy("day", "host")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def publish_delay_seconds():
    return (F.unix_micros("timestamp") - F.unix_micros("shopping_timestamp")) / F.lit(1_000_000.0)


def late_share_by_hour(events: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Share of events per publish hour published more than the watermark
    delay after their event time."""
    late = (F.unix_micros("timestamp") - F.unix_micros("shopping_timestamp")) > delay_seconds * 1_000_000
    return (
        events.filter(F.col("shopping_timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count(F.when(late, 1)).alias("late_count"),
        )
        .withColumn("late_share", F.col("late_count") / F.col("record_count"))
    )


def publish_delay_quantiles(events: DataFrame, accuracy: int = 10_000, by: str = "topic") -> DataFrame:
    """Approximate p50/p90/p99 of the publish delay per topic (or another
    key), with the exact count and maximum. ``percentile_approx`` keeps a
    mergeable sketch per task, so no group's delays are ever gathered in
    one place."""
    q = F.percentile_approx(publish_delay_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        events.filter(F.col("shopping_timestamp").isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            q.alias("q"),
            F.max(publish_delay_seconds()).alias("max_delay"),
        )
        .select(
            by,
            "record_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "max_delay",
        )
    )


def action_burst_minutes(
    events: DataFrame,
    history_minutes: int = BURST_HISTORY_MINUTES,
    min_events: int = BURST_MIN_EVENTS,
    factor: float = BURST_FACTOR,
) -> DataFrame:
    """Event-time minutes whose count jumps far above the preceding hour's
    mean (empty minutes count as zero).

    Each minute's count is sent forward to the next ``history_minutes``
    minutes and summed there: a shuffle over per-minute counts, with no
    single-partition window over the whole time line.
    """
    per_minute = (
        events.filter(F.col("shopping_timestamp").isNotNull())
        .groupBy(F.date_trunc("minute", "shopping_timestamp").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    history = (
        per_minute.select(
            F.explode(F.sequence(F.lit(1), F.lit(history_minutes))).alias("k"),
            "window_start",
            "event_count",
        )
        .select(
            (F.col("window_start") + F.make_dt_interval(mins=F.col("k"))).alias("window_start"),
            "event_count",
        )
        .groupBy("window_start")
        .agg(F.sum("event_count").alias("history"))
    )
    return (
        per_minute.join(history, "window_start", "left")
        .select(
            "window_start",
            "event_count",
            (F.coalesce(F.col("history"), F.lit(0)) / F.lit(float(history_minutes))).alias("baseline"),
        )
        .filter((F.col("event_count") >= min_events) & (F.col("event_count") > F.lit(factor) * F.col("baseline")))
    )


# DuckDB statements of the record-level reports, over the stored tables.
INGEST_RATE_PER_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, date_trunc('minute', "timestamp") AS minute_start,
       count(*) AS record_count,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes
FROM r GROUP BY ALL
"""

TOPIC_PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
p AS (SELECT topic, "partition", count(*) AS record_count,
             min("offset") AS first_offset, max("offset") AS last_offset,
             min("timestamp") AS first_publish, max("timestamp") AS last_publish
      FROM r GROUP BY ALL)
SELECT topic, "partition", record_count,
       record_count / sum(record_count) OVER (PARTITION BY topic) AS share,
       first_offset, last_offset, first_publish, last_publish
FROM p
"""


def partition_rate_per_minute(records: DataFrame) -> DataFrame:
    """Records per topic partition and publish minute, with the partition's
    share of its topic in that minute, to see when a partition runs hot.
    The share is a window over the per-minute counts of one topic."""
    per = records.groupBy("topic", "partition", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("record_count")
    )
    topic_minute = Window.partitionBy("topic", "minute_start")
    return per.withColumn("share", F.col("record_count") / F.sum("record_count").over(topic_minute))


def client_clock_skew(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Publish-delay quantiles per value of the optional ``client`` payload
    key (null when a producer sends none), to find client versions whose
    clocks run ahead or behind. The client and the event time are parsed
    before the de-duplication shuffle."""
    keyed = records.select(
        "topic", "partition", "offset", "timestamp",
        parse_payload("value", ["shopping_timestamp"]).getField("shopping_timestamp").alias("shopping_timestamp"),
        parse_payload_text("value", ["client"]).getField("client").alias("client"),
    ).dropDuplicates(["topic", "partition", "offset"])
    return publish_delay_quantiles(keyed, accuracy, by="client")

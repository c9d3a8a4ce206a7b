"""Record and offset audits: de-duplication checks, offset holes, producer
re-sends, echo messages, and consumer-group commits and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.config import ECHO_TOPICS

_TP = ["topic", "partition"]


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of offsets missing between present offsets of each topic
    partition.

    Gap edges are found with anti-joins hashed on the full record key, so a
    hot partition is spread over every task; only the (few) edge rows are
    ordered per partition to pair each gap's start with its end.
    """
    present = records.select(*_TP, "offset").distinct()
    bounds = present.groupBy(*_TP).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    starts = (
        present.select(*_TP, (F.col("offset") + 1).alias("offset"))
        .join(present, [*_TP, "offset"], "left_anti")
        .join(bounds, _TP)
        .filter(F.col("offset") < F.col("hi"))
        .select(*_TP, F.col("offset").alias("gap_start"))
    )
    ends = (
        present.select(*_TP, (F.col("offset") - 1).alias("offset"))
        .join(present, [*_TP, "offset"], "left_anti")
        .join(bounds, _TP)
        .filter(F.col("offset") > F.col("lo"))
        .select(*_TP, F.col("offset").alias("gap_end"))
    )
    k_start = F.row_number().over(Window.partitionBy(*_TP).orderBy("gap_start"))
    k_end = F.row_number().over(Window.partitionBy(*_TP).orderBy("gap_end"))
    return (
        starts.withColumn("k", k_start)
        .join(ends.withColumn("k", k_end), [*_TP, "k"])
        .select(*_TP, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))
    )


def retry_duplicates(records: DataFrame, within_seconds: int = 10, dedupe: bool = True) -> DataFrame:
    """Records re-sent by a producer retry: byte-identical to a lower offset
    on the same topic partition published at most ``within_seconds`` before.

    Payloads are compared by SHA-256 digest, taken in the scan stage, so the
    shuffles carry 32 bytes per record instead of the payload. Offsets are
    in publish order, so the original is the nearest lower offset with the
    same bytes. Copies are grouped per time bucket of ``within_seconds``
    (each record also joins the next bucket), which bounds a group of
    identical payloads by what one partition publishes in two buckets,
    instead of by every copy ever sent.
    """
    step = within_seconds * 1_000_000
    base = records.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        *_TP, "offset", "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"),
    )
    if dedupe:
        base = base.dropDuplicates([*_TP, "offset"])
    base = base.withColumn("bucket", F.floor(F.unix_micros("timestamp") / F.lit(step)))
    both = base.select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")
    ).withColumn("bucket", F.col("bucket") + F.col("shift"))
    w = Window.partitionBy(*_TP, "digest", "bucket").orderBy("offset", "shift")
    delay = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(w))
    return (
        both.select(
            *_TP, "offset", "shift",
            F.lag("offset").over(w).alias("original_offset"),
            delay.alias("delay"),
        )
        .filter(
            (F.col("shift") == 0)
            & F.col("original_offset").isNotNull()
            & (F.col("original_offset") < F.col("offset"))
            & F.col("delay").between(0, step)
        )
        .select(*_TP, "offset", "original_offset")
    )


def echo_messages(events: DataFrame, within_seconds: int = 1, pairs=ECHO_TOPICS) -> DataFrame:
    """Messages that repeat an action on a second topic shortly after the
    first: same action, target, value and url (all non-null, exact),
    published 0 to ``within_seconds`` after the source. When several
    sources match, the latest (then greatest partition, then offset) wins.

    The match is a range join on publish time, done as an equi-join on
    content and a time bucket (sources also join the next bucket), so only
    messages of equal content within two buckets are ever paired.
    """
    step = within_seconds * 1_000_000
    fields = ["action_type", "target", "value", "url"]
    pair_map = F.create_map(*[x for echo, src in pairs for x in (F.lit(echo), F.lit(src))])
    usable = events.filter(
        F.col("topic").isin([t for p in pairs for t in p])
        & F.col("action_type").isNotNull() & F.col("target").isNotNull()
        & F.col("value").isNotNull() & F.col("url").isNotNull()
    ).withColumn("bucket", F.floor(F.unix_micros("timestamp") / F.lit(step)))
    echoes = usable.filter(F.col("topic").isin([e for e, _ in pairs])).select(
        "topic", "partition", "offset", "timestamp", "bucket", *fields,
        pair_map[F.col("topic")].alias("source_topic"),
    )
    sources = usable.filter(F.col("topic").isin([s for _, s in pairs])).select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("source_ts"),
        *fields,
        F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
    )
    delay = F.unix_micros("timestamp") - F.unix_micros("source_ts")
    matched = echoes.join(sources, ["source_topic", "bucket", *fields]).filter(delay.between(0, step))
    best = F.max(F.struct("source_ts", "source_partition", "source_offset", "source_topic"))
    return (
        matched.groupBy("topic", "partition", "offset")
        .agg(best.alias("s"))
        .select(
            "topic", "partition", "offset",
            F.col("s.source_topic").alias("source_topic"),
            F.col("s.source_partition").alias("source_partition"),
            F.col("s.source_offset").alias("source_offset"),
        )
    )


_GTP = ["group_id", "topic", "partition"]


def latest_offset_commits(commits: DataFrame) -> DataFrame:
    """The current commit per group, topic and partition: greatest
    commit_time, then greatest offset, then least metadata (null last).

    One hash aggregate with a partial step; the rule is order-free, so
    applying commits in any order as upserts gives the same table.
    """
    order_key = F.struct(
        (-F.unix_micros("commit_time")).alias("t"),
        (-F.col("committed_offset")).alias("o"),
        F.col("metadata").isNull().alias("m_null"),
        F.col("metadata").alias("m"),
        F.col("committed_offset"),
        F.col("commit_time"),
    )
    return (
        commits.groupBy(*_GTP)
        .agg(F.min(order_key).alias("c"))
        .select(
            *_GTP,
            F.col("c.committed_offset").alias("committed_offset"),
            F.col("c.commit_time").alias("commit_time"),
            F.col("c.m").alias("metadata"),
        )
    )


def merge_offset_commits(current: DataFrame, commits: DataFrame) -> DataFrame:
    """Upsert new commits into a current-offsets table with the same rule."""
    cols = [*_GTP, "committed_offset", "commit_time", "metadata"]
    return latest_offset_commits(current.select(*cols).unionByName(commits.select(*cols)))


def log_end_offsets(records: DataFrame) -> DataFrame:
    return records.groupBy(*_TP).agg((F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(current: DataFrame, records: DataFrame) -> DataFrame:
    """Records each group still has to read per topic partition."""
    return (
        current.join(log_end_offsets(records), _TP, "left")
        .select(
            *_GTP,
            "committed_offset",
            F.coalesce("log_end_offset", F.lit(0)).cast("bigint").alias("log_end_offset"),
        )
        .withColumn("lag", F.col("log_end_offset") - F.col("committed_offset"))
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that move a group's offset backwards on a partition."""
    w = Window.partitionBy(*_GTP).orderBy("commit_time", "committed_offset")
    return (
        commits.select(*_GTP, "commit_time", "committed_offset")
        .distinct()
        .withColumn("previous_offset", F.lag("committed_offset").over(w))
        .filter(F.col("committed_offset") < F.col("previous_offset"))
    )


# DuckDB statements of the offset and commit reports.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

RETRY_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
           WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT a.topic, a."partition", a."offset", max(b."offset") AS original_offset
FROM r a JOIN r b
  ON a.topic = b.topic AND a."partition" = b."partition" AND a.value = b.value
 AND b."offset" < a."offset"
 AND a."timestamp" - b."timestamp" BETWEEN INTERVAL 0 SECOND AND INTERVAL 10 SECOND
GROUP BY ALL
"""

LATEST_OFFSET_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_offset, commit_time, metadata
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
        ORDER BY commit_time DESC, committed_offset DESC, metadata ASC NULLS LAST) AS rn
      FROM offset_commits)
WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH c AS (""" + LATEST_OFFSET_COMMITS_SQL + """),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM topic_records GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       CAST(coalesce(e.log_end_offset, 0) AS BIGINT) AS log_end_offset,
       CAST(coalesce(e.log_end_offset, 0) - c.committed_offset AS BIGINT) AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""

COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM offset_commits),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                ORDER BY commit_time, committed_offset) AS previous_offset FROM d)
SELECT * FROM p WHERE committed_offset < previous_offset
"""


def consumer_lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Each commit's lag when it was made: the log end offset at commit time
    (one past the greatest offset published at or before it, 0 if none)
    minus the committed offset.

    An exact as-of join without pairing every commit with every record:
    records are reduced to their greatest offset per topic partition and
    second; a running maximum over those per-second rows (ordered with each
    commit just before the records of its own second) gives the log end up
    to the commit's second, and a join on the commit's own second adds the
    records published within it up to the commit time.
    """
    second = F.date_trunc("second", "timestamp")
    per_second = records.groupBy(*_TP, second.alias("t")).agg(F.max("offset").alias("max_offset"))
    distinct_commits = commits.select(*_GTP, "commit_time", "committed_offset").distinct()
    points = per_second.select(*_TP, "t", F.lit(1).alias("kind"), "max_offset").unionByName(
        distinct_commits.select(*_TP, F.date_trunc("second", "commit_time").alias("t"), F.lit(0).alias("kind"),
                                F.lit(None).cast("bigint").alias("max_offset")).distinct()
    )
    upto = Window.partitionBy(*_TP).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    before = points.withColumn("before_max", F.max("max_offset").over(upto)).filter(F.col("kind") == 0).select(
        *_TP, "t", "before_max"
    )
    same_second = (
        distinct_commits.withColumn("t", F.date_trunc("second", "commit_time"))
        .join(records.select(*_TP, "offset", "timestamp").withColumn("t", second), [*_TP, "t"])
        .filter(F.col("timestamp") <= F.col("commit_time"))
        .groupBy(*_GTP, "commit_time", "committed_offset")
        .agg(F.max("offset").alias("within_max"))
    )
    return (
        distinct_commits.withColumn("t", F.date_trunc("second", "commit_time"))
        .join(before, [*_TP, "t"], "left")
        .join(same_second, [*_GTP, "commit_time", "committed_offset"], "left")
        .select(
            *_GTP,
            "commit_time",
            "committed_offset",
            (F.coalesce(F.greatest("before_max", "within_max"), F.lit(-1)) + 1).alias("log_end_offset"),
        )
        .withColumn("lag", F.col("log_end_offset") - F.col("committed_offset"))
    )


def echo_share_by_hour(events: DataFrame, within_seconds: int = 1, pairs=ECHO_TOPICS) -> DataFrame:
    """Per echo topic and publish hour: its records, how many of them echo a
    message of the paired topic, and that share, to correct topic totals
    for actions counted twice. Echo keys meet their records through a join
    hashed on the full record key."""
    echo_topics = [e for e, _ in pairs]
    on_echo_topics = events.filter(F.col("topic").isin(echo_topics)).select(
        "topic", "partition", "offset", F.date_trunc("hour", "timestamp").alias("hour_start")
    )
    echoes = echo_messages(events, within_seconds, pairs).select(
        "topic", "partition", "offset", F.lit(1).alias("is_echo")
    )
    return (
        on_echo_topics.join(echoes, ["topic", "partition", "offset"], "left")
        .groupBy("topic", "hour_start")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count("is_echo").alias("echo_count"))
        .withColumn("echo_share", F.col("echo_count") / F.col("record_count"))
    )

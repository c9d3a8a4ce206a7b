"""Jobs that write: typed tables, quarantines, current offsets, topic
publishing, replays, and the streaming window-count, metrics, fan-out and
subscription jobs.

Each job writes under a fresh folder of the session's shared checkpoint
root (``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import run_folder, use_utc
from shoptrail.operators import offsets, quality
from shoptrail.operators.events import distinct_records, encode_events, events_table, format_records
from shoptrail.operators.metrics import clean_samples
from shoptrail.operators.windows import window_counts
from shoptrail.plans import common, reports
from shoptrail.schema import COMMIT_SCHEMA, RECORD_KEY, WINDOW_COUNT_COLUMNS
from shoptrail.sinks.collection import VersionedCollection
from shoptrail.sinks.documents import DocumentCollection
from shoptrail.sinks.push import FolderReceiver
from shoptrail.sinks.topics import publish_records, publish_to_folders
from shoptrail.sinks.versions import VersionedFolder
from shoptrail.sources.files import file_index, in_unread_files
from shoptrail.sources.tables import path_exists, read_table
from shoptrail.sources.topics import first_start_position, published_since, stream_records, stream_table
from shoptrail.streaming.jobs import (
    FanOut,
    counted_records,
    run_to_end,
    start_clock_samples,
    start_subscription,
    start_topic_metrics,
    start_window_documents,
    start_window_fanout,
)

RECORDS_FILE = "topic_records.parquet"
EXPORT_FIRST_START = "2024-01-10 00:00:00"


def _write_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def record_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stored topic records read as a stream (a file or folder in ``base``)."""
    use_utc(spark)
    return stream_table(spark, base, RECORDS_FILE)


# --- batch writers -------------------------------------------------------

def parse_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed events table of the shopping topics."""
    out = run_folder(spark, "events")
    return _write_parquet(spark, events_table(common.events(spark, base)), out)


def dedupe_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Write topic records with repeated rows of a record removed."""
    out = run_folder(spark, "records-distinct")
    return _write_parquet(spark, common.distinct_all(spark, base), out)


def quarantine_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Route unusable shopping payloads to a quarantine with their reason,
    and clean records onward; returns every record's status. The output
    folder (fresh by default) holds both, partitioned by status; read them
    with ``quarantined`` and ``clean_records``."""
    root = folder or run_folder(spark, "quarantine")
    checked = quality.payload_quarantine(common.distinct_shopping(spark, base))
    checked.write.mode("errorifexists").partitionBy("status").parquet(os.path.join(root, "checked"))
    stored = spark.read.parquet(os.path.join(root, "checked"))
    return stored.select(*RECORD_KEY, "status")


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records of a quarantine run, with their reason."""
    return spark.read.parquet(os.path.join(folder, "checked")).filter(F.col("status") != "ok")


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records of a quarantine run, ready for counting."""
    return spark.read.parquet(os.path.join(folder, "checked")).filter(F.col("status") == "ok").drop("status")


def current_offsets_job(spark: SparkSession, base: str, current: str | None = None) -> DataFrame:
    """Merge the commit log into the current-offsets table.

    ``current`` is the folder of the table so far; without it the log starts
    a new one. The merged table is written to a folder of its own."""
    use_utc(spark)
    commits = read_table(spark, base, "offset_commits")
    before = spark.read.parquet(current) if current else commits.limit(0)
    return _write_parquet(spark, offsets.merge_offset_commits(before, commits), run_folder(spark, "current-offsets"))


def metric_cleaning_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned metric series table."""
    use_utc(spark)
    out = run_folder(spark, "metric-series")
    return _write_parquet(spark, clean_samples(read_table(spark, base, "metric_samples")), out)


def event_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Re-publish parsed events with a time as canonical JSON payloads, one
    folder per topic; returns the published payloads read back."""
    out = run_folder(spark, "published")
    timed = common.events(spark, base).filter(F.col("shopping_timestamp").isNotNull())
    publish_to_folders(encode_events(timed, keep=RECORD_KEY), out)
    return spark.read.parquet(out).select(*RECORD_KEY, "payload")


def read_new_records(
    spark: SparkSession,
    records: DataFrame,
    folder: str,
    group: str,
    earlier: DataFrame | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Render the records that a consumer group has not read yet.

    The group's commits are kept in ``folder`` and the next run starts there.
    ``earlier`` holds commits made elsewhere. A partition without a commit is
    read from its earliest record. The commit follows the written text, so a
    run that fails is repeated in full. With an ``index`` of their files only
    those with unread records are opened.
    """
    run = f"run-{uuid.uuid4().hex[:12]}"
    commits = spark.createDataFrame([], COMMIT_SCHEMA) if earlier is None else earlier.select(*COMMIT_SCHEMA.fieldNames())
    log = os.path.join(folder, "commits")
    if path_exists(spark, log):
        commits = commits.unionByName(spark.read.schema(COMMIT_SCHEMA).parquet(log))
    start = offsets.latest_offset_commits(commits.filter(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("start_offset")
    )
    if index is not None:
        records = in_unread_files(records, index, start)
    unread = records.join(start, ["topic", "partition"], "left").filter(
        F.col("offset") >= F.coalesce("start_offset", F.lit(0))
    )
    text = _write_parquet(spark, format_records(distinct_records(unread)), os.path.join(folder, "text", run))
    text.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"),
    ).write.mode("append").parquet(log)
    return text


def event_reader_job(
    spark: SparkSession, base: str, group: str = "event-reader", folder: str | None = None
) -> DataFrame:
    """Replay the shopping topics for a consumer group from its committed
    offsets (or the earliest record) as text. A later run with the same
    ``folder`` returns only what is new."""
    folder = folder or run_folder(spark, f"reader-{group}")
    return read_new_records(
        spark, common.shopping_records(spark, base), folder, group, read_table(spark, base, "offset_commits"),
        file_index(spark, common.records(spark, base), os.path.join(folder, "files")),
    )


def batch_window_documents_job(spark: SparkSession, base: str, collection: str | None = None) -> DataFrame:
    """Recount every stored record per minute and action (open windows
    included) and upsert the counts into the document collection."""
    docs = DocumentCollection(collection or os.path.join(run_folder(spark, "documents"), "collection"))
    counts = window_counts(common.events(spark, base, ["shopping_timestamp", "action_type"]), "action_type")
    docs.write(counts, f"batch-{os.path.basename(run_folder(spark, 'recount'))}")
    return docs.read(spark).select(*WINDOW_COUNT_COLUMNS)


def collection_compaction_job(spark: SparkSession, base: str, small_files: int = 100) -> DataFrame:
    """Fill a collection with the closed windows of an hourly stream, upsert a
    full recount, then merge the small files; the documents of each version."""
    late = reports.late_events(spark, base).select(*WINDOW_COUNT_COLUMNS)
    docs = VersionedCollection(spark, run_folder(spark, "compacted-documents"), late.schema)
    recount = window_counts(common.events(spark, base, ["shopping_timestamp", "action_type"]), "action_type")
    # Hourly batches leave a small file each.
    docs.upsert(late.repartition(small_files, F.date_trunc("hour", "window_end")))
    docs.upsert(recount)
    steps = range(1, docs.compact() + 1)
    shown = [docs.read(step).select(F.lit(step).alias("version"), *WINDOW_COUNT_COLUMNS) for step in steps]
    return reduce(DataFrame.unionByName, shown)


# --- streaming jobs ------------------------------------------------------

def _collected_windows(spark: SparkSession, docs: DocumentCollection) -> DataFrame:
    found = docs.read(spark)
    if found is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, action_type string, event_count bigint")
    return found.select(*WINDOW_COUNT_COLUMNS)


def action_window_job(
    spark: SparkSession,
    base: str,
    window: str = "1 minute",
    slide: str | None = None,
    delay: str = "1 minute",
    topics: list[str] | None = None,
    start: str | None = None,
    checkpoint: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """The flagship stream: subscribe to the shopping topics, parse, count
    per action in event-time windows under the watermark, and append each
    closed window to the document collection.

    ``start`` leaves out what was published before it; the first start is
    recorded beside the checkpoint and holds for every restart. A run with
    the ``checkpoint`` and ``collection`` of an earlier one goes on where
    that stopped.
    """
    root = run_folder(spark, "action-windows")
    checkpoint = checkpoint or os.path.join(root, "checkpoint")
    docs = DocumentCollection(collection or os.path.join(root, "documents"))
    records = record_stream(spark, base)
    if start is not None:
        records = published_since(records, first_start_position(spark, checkpoint, start))
    run_to_end(start_window_documents(
        records, docs, checkpoint,
        topics=topics or common.shopping_topics(spark, base), state_partitions=spark.sparkContext.defaultParallelism,
        window=window, slide=slide, delay=delay,
    ))
    return _collected_windows(spark, docs)


def publish_subscribe_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the shopping events to topics, then subscribe to those topics
    and count actions per minute."""
    root = run_folder(spark, "published-topics")
    timed = common.events(spark, base).filter(F.col("shopping_timestamp").isNotNull())
    publish_records(encode_events(timed, keep=["topic"]), VersionedFolder(spark, os.path.join(root, "topics")))
    docs = DocumentCollection(os.path.join(root, "documents"))
    run_to_end(start_window_documents(
        stream_records(spark, os.path.join(root, "topics")), docs, os.path.join(root, "checkpoint"),
        topics=common.shopping_topics(spark, base), state_partitions=spark.sparkContext.defaultParallelism,
    ))
    return _collected_windows(spark, docs)


def sliding_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute windows every minute, emitted when closed."""
    return action_window_job(spark, base, window="5 minutes", slide="1 minute")


def topic_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Running per-topic totals from the stream, as exposition lines."""
    root = run_folder(spark, "topic-metrics")
    folder = os.path.join(root, "exposition")
    run_to_end(
        start_topic_metrics(
            record_stream(spark, base), folder, os.path.join(root, "checkpoint"), topics=common.shopping_topics(spark, base)
        )
    )
    return spark.read.text(folder).withColumnRenamed("value", "line")


def window_fanout_job(spark: SparkSession, base: str) -> DataFrame:
    """Closed window counts delivered to documents and a push receiver in
    one pass per micro-batch; returns every delivered row with its sink."""
    root = run_folder(spark, "fanout")
    docs = DocumentCollection(os.path.join(root, "documents"))
    receiver = FolderReceiver(os.path.join(root, "push"))
    failures = spark.sparkContext.accumulator(0)
    fan = FanOut(docs, receiver, failures)
    run_to_end(
        start_window_fanout(
            record_stream(spark, base), fan, os.path.join(root, "checkpoint"),
            topics=common.shopping_topics(spark, base), state_partitions=spark.sparkContext.defaultParallelism,
        )
    )
    cols = ["sink", *WINDOW_COUNT_COLUMNS, "batch_id"]
    found = docs.read(spark)
    delivered = [] if found is None else [found.withColumn("sink", F.lit("documents")).select(*cols)]
    if receiver.has_data():
        pushed = (
            spark.read.schema(
                "window struct<start: timestamp, end: timestamp>, action_type string, count bigint"
            )
            .option("timeZone", "UTC")
            .json(os.path.join(root, "push"))
        )
        delivered.append(
            pushed.select(
                F.lit("push").alias("sink"),
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "action_type",
                F.col("count").alias("event_count"),
                F.col("batch_id").cast("bigint").alias("batch_id"),
            )
        )
    if not delivered:
        return spark.createDataFrame([], "sink string, window_start timestamp, window_end timestamp, action_type string, event_count bigint, batch_id bigint")
    out = delivered[0]
    for d in delivered[1:]:
        out = out.unionByName(d)
    return out


def clock_sampled_topic_totals(
    spark: SparkSession, base: str, interval: str = "15 seconds", idle_samples: int = 1
) -> DataFrame:
    """Per-topic running totals sampled on the clock while the stored records
    are counted, and ``idle_samples`` times after nothing new comes."""
    root = run_folder(spark, "clock-samples")
    folder, checkpoint = os.path.join(root, "samples"), os.path.join(root, "checkpoint")
    sampling = start_clock_samples(counted_records(spark, checkpoint), folder, os.path.join(root, "clock"), interval)
    try:
        run_to_end(start_topic_metrics(
            record_stream(spark, base), os.path.join(root, "exposition"), checkpoint, topics=common.shopping_topics(spark, base)
        ))
        counted = datetime.now(timezone.utc).isoformat()
        # A tick that began earlier may have missed the last records.
        while sum(p["timestamp"] > counted and "addBatch" in p["durationMs"] for p in sampling.recentProgress) < idle_samples:
            if sampling.awaitTermination(1):
                raise RuntimeError("the sampling stopped")
    finally:
        sampling.stop()
    return spark.read.schema("topic string, sample_time timestamp, total bigint, batch_id bigint").parquet(folder).drop("batch")


def subscribe_topics_job(spark: SparkSession, base: str, first_start: str = EXPORT_FIRST_START) -> DataFrame:
    """Merge the shopping topics into one stream from the recorded first
    start; returns the records the subscription delivered."""
    root = run_folder(spark, "subscription")
    out = os.path.join(root, "records")
    run_to_end(
        start_subscription(
            spark, record_stream(spark, base), out, os.path.join(root, "checkpoint"),
            topics=common.shopping_topics(spark, base), first_start=first_start,
        )
    )
    return spark.read.parquet(out).select("topic", "partition", "offset", "timestamp", "value")

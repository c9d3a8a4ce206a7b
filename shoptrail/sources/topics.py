"""Topic records as a batch or a stream, and topic selection.

Offline, a topic is a set of Parquet files of records with the columns a
Kafka source gives (topic, partition, offset, timestamp, value). Selecting
topics is a filter on ``topic`` that Spark pushes into the Parquet scan;
against a broker the same list goes to the Kafka source's ``subscribe``.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.config import MAX_CATALOG_TOPICS, SHOPPING_TOPICS
from shoptrail.schema import RECORD_SCHEMA


def catalog_topics(catalog: DataFrame, kind: str | None = "shopping") -> list[str]:
    """Names of the catalog's topics of one kind (all with ``kind=None``),
    exact and case-sensitive.

    The catalog is metadata; its size is checked before the names come to
    the driver, where they become a pushed-down ``IN`` filter.
    """
    chosen = catalog if kind is None else catalog.filter(F.col("kind") == kind)
    rows = chosen.select("topic").limit(MAX_CATALOG_TOPICS + 1).collect()
    if len(rows) > MAX_CATALOG_TOPICS:
        raise ValueError(f"more than {MAX_CATALOG_TOPICS} topics of kind {kind!r} in the catalog")
    return sorted({r.topic for r in rows if r.topic is not None})


def on_topics(records: DataFrame, topics: list[str] | tuple[str, ...] = SHOPPING_TOPICS) -> DataFrame:
    """Records of the named topics only; the filter reaches the scan."""
    return records.filter(F.col("topic").isin(list(topics)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic records (a Parquet file or folder)."""
    return spark.read.parquet(path)


def stream_records(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = RECORD_SCHEMA,
) -> DataFrame:
    """Topic records arriving as files in a folder, as a stream.

    ``file_glob`` picks the record files among others in the folder;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession,
    base: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = RECORD_SCHEMA,
) -> DataFrame:
    """A stored table of ``base`` as a stream: one file, or a folder
    of part files, which may be partitioned by topic."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return stream_records(spark, path.toString(), max_files_per_trigger=max_files_per_trigger, schema=schema)
    return stream_records(spark, base, file_glob=name, max_files_per_trigger=max_files_per_trigger, schema=schema)


def kafka_options(
    servers: str,
    topics: list[str] | tuple[str, ...] = SHOPPING_TOPICS,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to the topics.

    ``starting_offsets`` applies to a first start only; after that the
    checkpoint decides where the query resumes.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_starting_offsets(
    current: DataFrame,
    partitions: DataFrame,
    max_partitions: int = 1_000_000,
) -> str:
    """Kafka ``startingOffsets`` JSON that resumes a consumer group: each
    known topic partition starts at the group's committed offset, or at the
    earliest offset (-2) when the group has none.

    ``current`` holds the group's current commits (topic, partition,
    committed_offset); ``partitions`` the topic partitions to read. One
    entry per partition is collected, after a size check.
    """
    rows = (
        partitions.select("topic", "partition").distinct()
        .join(current.select("topic", "partition", "committed_offset"), ["topic", "partition"], "left")
        .limit(max_partitions + 1)
        .collect()
    )
    if len(rows) > max_partitions:
        raise ValueError(f"more than {max_partitions} topic partitions")
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        start = -2 if r.committed_offset is None else int(r.committed_offset)
        offsets.setdefault(r.topic, {})[str(r.partition)] = start
    return json.dumps(offsets, sort_keys=True)


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Topic records from a Kafka broker (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .load()
        .select("topic", "partition", "offset", "timestamp", "value")
    )


START_FILE = "first_start"


def first_start_position(spark: SparkSession, checkpoint: str, start: str | None = None) -> str:
    """The stream's first start time, recorded beside its checkpoint.

    A file stream has no 'latest' position, so the first start records the
    time it began (or the given one) and every restart reads that record
    back instead of applying a new start time. The record is written through
    Spark, so it lives on the same shared storage as the checkpoint.
    """
    path = checkpoint.rstrip("/") + "_" + START_FILE
    try:
        return spark.read.schema("start string").json(path).first().start
    except Exception as err:  # nothing recorded yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    if start is None:
        start = datetime.now(timezone.utc).isoformat()
    spark.createDataFrame([(start,)], "start string").coalesce(1).write.mode("errorifexists").json(path)
    return start


def published_since(records: DataFrame, start: str | Column) -> DataFrame:
    s = F.lit(start).cast("timestamp") if isinstance(start, str) else start
    return records.filter(F.col("timestamp") >= s)

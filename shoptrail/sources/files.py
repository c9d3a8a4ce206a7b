"""An index of record files: which offsets of each topic partition a file holds.

A reader that goes on from its commits opens only the files that hold something
unread. Files never change once they are there, so each is looked into once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import path_exists

INDEX_SCHEMA = "file string, topic string, partition int, first_offset bigint, last_offset bigint"
FILE = "_metadata.file_path"


def file_index(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """The index kept in ``folder``, brought up to date with all files of ``records``.

    ``records`` is a stored table as it was read, without filters.
    """
    known = []
    if path_exists(spark, folder):
        known = [r.file for r in spark.read.schema(INDEX_SCHEMA).parquet(folder).select("file").distinct().collect()]
    (
        records.filter(~F.col(FILE).isin(known)).groupBy(F.col(FILE).alias("file"), "topic", "partition")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
        .write.mode("append").parquet(folder)
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)


def in_unread_files(records: DataFrame, index: DataFrame, start: DataFrame) -> DataFrame:
    """Records of the files that hold an offset at or after ``start_offset`` of their
    topic partition, or a partition without one. Spark opens no other file.

    The names of those files go through the driver, as all names do when Spark
    lists a table.
    """
    unread = index.join(start, ["topic", "partition"], "left").filter(F.col("last_offset") >= F.coalesce("start_offset", F.lit(0)))
    return records.filter(F.col(FILE).isin([r.file for r in unread.select("file").distinct().collect()]))

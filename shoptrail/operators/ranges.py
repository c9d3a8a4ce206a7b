"""Record offsets as ranges: what was taken, in little space.

A topic partition that was read without gaps is one range, however many
records it holds, so a table of ranges grows with the gaps only. It tells exactly
which records are new, whenever they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.schema import RECORD_KEY

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)

# Offsets that are compared in one task at most; a busy partition spreads over many.
BLOCK_OFFSETS = 1 << 16


def _block(offset: str):
    return F.floor(F.col(offset) / BLOCK_OFFSETS)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch, joined into one."""
    before = Window.partitionBy("topic", "partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("topic", "partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    return (
        ranges.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(so_far))
        .groupBy("topic", "partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(*RANGE_SCHEMA.fieldNames())
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of offsets that records have; repeats change nothing."""
    order = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    runs = records.select(*RECORD_KEY).distinct().withColumn("block", _block("offset"))
    runs = runs.withColumn("run", F.col("offset") - F.row_number().over(order))
    pieces = runs.groupBy("topic", "partition", "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    return merged_ranges(pieces.select(*RANGE_SCHEMA.fieldNames()))


def unseen_records(records: DataFrame, taken: DataFrame) -> DataFrame:
    """Records outside the ranges taken, one row for each.

    Ranges are cut into blocks. In each block they are lined up with the
    records by offset; a record is new if nothing before it reaches it.
    """
    block = F.explode(F.sequence(_block("first"), _block("last"))).alias("block")
    known = taken.select("topic", "partition", block, "first", "last").select(
        "topic", "partition", "block",
        F.greatest("first", F.col("block") * BLOCK_OFFSETS).alias("offset"),
        F.col("last").alias("until"),
        F.lit(None).cast(records.select(F.struct("*")).schema[0].dataType).alias("record"),
    )
    rows = records.select(
        "topic", "partition", _block("offset").alias("block"), "offset", F.col("offset").alias("until"), F.struct("*").alias("record")
    )
    before = (
        Window.partitionBy("topic", "partition", "block").orderBy("offset", F.col("record").isNotNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = F.coalesce(F.max("until").over(before) >= F.col("offset"), F.lit(False))
    return known.unionByName(rows).withColumn("reached", reached).filter("record IS NOT NULL AND NOT reached").select("record.*")


def range_totals(ranges: DataFrame) -> DataFrame:
    """How many records of each topic the ranges hold."""
    return ranges.groupBy("topic").agg(F.sum(F.col("last") - F.col("first") + 1).alias("total"))

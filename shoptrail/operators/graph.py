"""Connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.config import checkpoint_root


def _stored(rows: DataFrame) -> DataFrame:
    """`rows` written to the shared checkpoint folder and read back as a table.

    Its size is then known. A checkpoint keeps the size estimated for its plan,
    and joins of joins would multiply that turn by turn.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/links-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _merged(links: DataFrame, turn: int) -> DataFrame:
    """(id, into): each node and the one of its neighbours and itself that it merges into.

    That is the first in an order shuffled anew for each turn, so that about
    half of the nodes go, however the links run.
    """
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    place = F.xxhash64(F.lit(turn), "b")
    first = around.groupBy(F.col("a").alias("id")).agg(F.min(F.struct(place.alias("place"), "b")).alias("near"))
    own = F.struct(F.xxhash64(F.lit(turn), "id").alias("place"), F.col("id").alias("b"))
    return first.select("id", F.least("near", own)["b"].alias("into"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node but the smallest of each component.

    `links` has columns a and b. Nodes merge with neighbours until no link is
    left, and each turn has only the links between merged nodes to read, so
    long chains and large components cost little more than the first turns.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    turns = []
    while not turns or not links.isEmpty():
        merged = _stored(_merged(links, len(turns)))
        turns.append(merged)
        for end in "ab":
            links = links.join(merged.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("into", f"_{end}")
        links = links.select(F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b"))
        links = _stored(links.where("a > b").distinct())
    found = turns.pop()
    while turns:
        later = found.select(F.col("id").alias("into"), F.col("into").alias("last"))
        found = turns.pop().join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    found = _stored(found)
    least = found.groupBy("into").agg(F.min("id").alias("component"))
    return found.join(least, "into").where("id > component").select("id", "component")

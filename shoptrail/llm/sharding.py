"""Shards from a weighted hash tree of regions, racks and shards.

A row descends the tree: at each level every child draws a value from the
row's key, scaled by the child's weight, and the smallest draw wins. A draw
depends on the key and that child alone, so a changed weight moves rows only
into or out of the subtree that holds it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_documents

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3

#: Hash buckets in which the rows of a shard are numbered side by side.
SLOT_BUCKETS = 512


def uniform_tree(shards: int) -> dict[tuple[int, int, int], float]:
    """Weight 1 for each (region, rack, shard); racks and regions fill in turn.

    A shard beyond full regions opens a region of its own, so that it takes
    rows only into itself.
    """
    rack = [s // SHARDS_PER_RACK for s in range(shards)]
    return {(r // RACKS_PER_REGION, r, s): 1.0 for s, r in enumerate(rack)}


def _least_draw(key: Column, level: int, children: Column) -> Column:
    """The child whose draw is least; a double weight halves a child's draws."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11)
        value = -F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / child["weight"]
        return F.struct(value.alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, draw))["id"]


def shard_of(key: Column, tree: dict[tuple[int, int, int], float]) -> Column:
    """The shard of each key. Equal keys, nulls among them, share a shard."""
    weights: list[dict[int, dict[int, float]]] = [defaultdict(lambda: defaultdict(float)) for _ in range(3)]
    for (region, rack, shard), weight in tree.items():
        if weight > 0:
            for level, (parent, child) in enumerate(((0, region), (region, rack), (rack, shard))):
                weights[level][parent][child] += weight
    node = F.lit(0)
    for level, parents in enumerate(weights):
        children = F.create_map(*(
            x for parent, its in sorted(parents.items()) for x in (
                F.lit(parent),
                F.array(*(F.struct(F.lit(c).alias("id"), F.lit(w).alias("weight")) for c, w in sorted(its.items()))),
            )
        ))
        node = _least_draw(key, level, F.element_at(children, node))
    return node


def number_slots(rows: DataFrame, group: str, key: str, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Add `slot`, numbering the rows of each group from 0 without gaps.

    Rows are numbered inside hash buckets of the key, and each bucket starts
    where the one before ended, so no task holds a whole group.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        rows.join(starts, [group, "_bucket"])
        .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
        .drop("_bucket", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """`docs` with `shard`, chosen by doc_id; other columns stay as they are."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), uniform_tree(shards)))


def shard_assignment(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard, slot and size of every document, and its shard if one is added.

    A null text counts as no bytes. Repeated rows share a shard and get slots
    of their own.
    """
    docs = read_documents(spark, sf_dir)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), uniform_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), uniform_tree(shards + 1)).alias("grown_shard"),
    )
    return number_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

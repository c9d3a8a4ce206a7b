"""Fixity audit of WARC replicas by Merkle trees.

Every record has a digest. A file's records are grouped by ranges of offsets,
a range's digest covers its records in order, and each level above covers
`FAN_OUT` ranges of the one below. Replicas with the same root agree. Where
roots differ, only the children of nodes that differ are compared, down to the
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import checkpointed

RANGE_BYTES = 1 << 16
FAN_OUT_BITS = 4


def warc_record(url: Column, record_id: Column, body: Column) -> Column:
    """The bytes of a response record; a null body is an empty one."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), record_id.cast("string"),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def lay_out(records: DataFrame, order: str) -> DataFrame:
    """Add `offset`, where each record begins in its `file`, with records in the given order."""
    before = Window.partitionBy("file").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    lengths = records.select("file", order, F.octet_length("record").alias("_length"))
    offsets = lengths.select("file", order, F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("offset"))
    return records.join(offsets, ["file", order])


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, digest) of records (file, offset, record), kept for the audit.

    Repeated rows count once; a null record has the digest of no bytes.
    """
    body = F.coalesce("record", F.lit(b""))
    return checkpointed(records.select("file", "offset", F.unhex(F.sha2(body, 256)).alias("digest")).distinct())


def _parent(children: DataFrame, node: Column, place: str) -> DataFrame:
    """Nodes over children, whose digests are joined in order of place."""
    inside = F.array_sort(F.collect_list(F.struct(F.col(place).alias("at"), "digest")))
    joined = F.aggregate(inside, F.lit("").cast("binary"), lambda sofar, x: F.concat(sofar, F.encode(x["at"].cast("string"), "utf-8"), x["digest"]))
    return children.groupBy("file", node.alias("node")).agg(F.unhex(F.sha2(joined, 256)).alias("digest"))


def hash_tree(digests: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, digest) of each level, from offset ranges up to the root."""
    tree = [checkpointed(_parent(digests, F.floor(F.col("offset") / RANGE_BYTES), "offset"))]
    for _ in range(levels):
        tree.append(checkpointed(_parent(tree[-1], F.shiftright("node", FAN_OUT_BITS), "node")))
    return tree


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks, with both digests."""
    both = left.withColumnRenamed("digest", "left").join(right.withColumnRenamed("digest", "right"), keys, "full_outer")
    return both.where(~F.col("left").eqNullSafe(F.col("right")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records (file, offset, record) that two replicas don't share.

    Returns file, offset and `fault`: corrupt where the bytes differ, missing or
    extra where only the left or right replica has a record at the offset.
    """
    left, right = record_digests(left), record_digests(right)
    last = left.unionByName(right).agg(F.max("offset")).first()[0] or 0
    levels = -(-(last // RANGE_BYTES).bit_length() // FAN_OUT_BITS)
    trees = hash_tree(left, levels), hash_tree(right, levels)
    suspects = _differing(trees[0][levels], trees[1][levels], ["file", "node"]).select("file", "node")
    for level in range(levels - 1, -1, -1):
        above = suspects.withColumnRenamed("node", "_above")
        sides = [
            tree[level].withColumn("_above", F.shiftright("node", FAN_OUT_BITS)).join(above, ["file", "_above"]).drop("_above")
            for tree in trees
        ]
        suspects = checkpointed(_differing(*sides, ["file", "node"]).select("file", "node"))
    sides = [
        side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "node"]).drop("node")
        for side in (left, right)
    ]
    fault = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("corrupt")
    return _differing(*sides, ["file", "offset"]).select("file", "offset", fault.alias("fault"))

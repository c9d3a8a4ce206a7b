"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the words by its weight. A source whose share is
beyond `max_epochs` times its size is held there, and what it leaves is dealt
to the others by weight until all fit. A source then repeats whole as often as
its target allows, and a seeded part of its documents makes up the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_documents

WORD_GAPS = r"[\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
#: Hash ranges of a source in which documents are ranked side by side.
RANK_BITS = 10


def word_count(text: Column) -> Column:
    """Runs of characters that are not white space; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add `weight`: the weights repeat over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add `target` to one row a source (source_size, weight).

    Sources are taken by how soon they fill. One is full if the level that is
    left for it and those after it reaches its cap; the first that is not full has
    the highest level of those left and sets it for all of them.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = sources.withColumn("_cap", cap).withColumn("_level", level)
    open_level = F.when(F.col("_cap") > F.col("_level") * F.col("weight"), F.col("_level"))
    common = F.max(open_level).over(Window.partitionBy())
    return (
        filled.withColumn("target", F.coalesce(F.least("_cap", common * F.col("weight")), F.col("_cap")))
        .drop("_cap", "_level")
    )


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row a document: size, source_size, target and `copies` in the mix.

    The part of a source that is taken once more goes by a seeded hash of
    doc_id: documents are taken in that order while the middle of each is
    within the part. Sums of hash ranges come first, so that ranking never
    holds a whole source. Documents without words follow the same rule and
    add none.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
        "_rank", F.xxhash64("doc_id", F.lit(seed))
    ).withColumn("_range", F.shiftrightunsigned("_rank", 64 - RANK_BITS))
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    sources = water_fill(cycle_weights(ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))), max_epochs)
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    marks = ranges.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        F.col("r.source").alias("_source"), F.col("_range").alias("_of"), "_start", "source_size", "target"
    )
    within = Window.partitionBy("source", "_range").orderBy("_rank", "doc_id", "size")
    middle = F.col("_start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    whole = F.floor(epochs)
    more = middle < (epochs - whole) * F.col("source_size")
    return (
        sized.join(marks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
        .withColumn("copies", (whole + more.cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: each row of `docs` as often as the mix takes it."""
    copies = mix_sources(docs, max_epochs, seed).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return (
        docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*[docs[c] for c in docs.columns])
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mix = mix_sources(read_documents(spark, sf_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source"
    )

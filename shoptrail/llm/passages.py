"""Passages that repeat between or inside documents, by content-defined chunks.

A gear hash rolls over the words of a text, and a chunk ends where it is least
among its neighbours. The cuts depend on a few words around them alone, so an
insertion moves none but the nearest, and a copied passage is cut the same way
wherever it stands. Chunks with one digest are copies; what neighbouring copies
make up together is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_documents
from .words import Words, mix, text_blocks

#: Words on each side of a cut that it is compared with; chunks have about twice as many.
REACH = 3
#: A passage of over 50 words keeps more than this in whole chunks; shorter set lines don't.
LEAST_WORDS = 20
#: Words of a chunk at most, for stretches of one word, where no place is least.
LONGEST = 16

CHUNK_DDL = "array<struct<at: int, n_words: int, digest: long, again: boolean>>"


def chunk_ends(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether a chunk ends after each word, given the text each word is in."""
    n = len(words)
    rolled = words.copy()
    if n > 1:
        same = text[1:] == text[:-1]
        rolled[1:] += np.where(same, words[:-1] << np.uint64(1), np.uint64(0))
    rolled = mix(rolled)
    ends = np.ones(n, bool)
    for k in range(1, min(REACH, n - 1) + 1):
        same = text[k:] == text[:-k]
        ends[k:] &= ~same | (rolled[k:] < rolled[:-k])
        ends[:-k] &= ~same | (rolled[:-k] <= rolled[k:])
    if n:
        ends[-1] = True
        ends[:-1] |= text[1:] != text[:-1]
        sizes = np.diff(np.flatnonzero(ends), prepend=-1)
        place = np.arange(1, n + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ends |= (np.repeat(sizes, sizes) > LONGEST) & (place % (LONGEST // 2) == 0)
    return ends


def chunks(text: Column) -> Column:
    """For each text its chunks: first word, words, digest, and whether it came before in the text."""

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts, sizes = [], [np.zeros(1, np.int64)]
            for data, offsets in text_blocks(texts):
                found = Words(data, offsets)
                words, text = found.fingerprints(), found.texts()
                ends = np.flatnonzero(chunk_ends(words, text)) + 1
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
                place = np.arange(len(words)) - np.repeat(starts, ends - starts)
                spread = mix(words + mix(place.astype(np.uint64) + np.uint64(1)))
                digest = np.add.reduceat(spread, starts) if len(starts) else spread
                owner = text[starts]
                order = np.lexsort((starts, digest, owner))
                again = np.zeros(len(starts), bool)
                again[order[1:]] = (digest[order[1:]] == digest[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
                parts.append((starts - found.bounds[owner], ends - starts, digest.view(np.int64), again))
                sizes.append(np.bincount(owner, minlength=len(offsets) - 1))
            columns = [np.concatenate(x) for x in zip(*parts)] or [np.empty(0, np.int64)] * 4
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.bool_())
            rows = pa.StructArray.from_arrays(
                [pa.array(x.astype(k.to_pandas_dtype()), k) for x, k in zip(columns, kinds)],
                names=["at", "n_words", "digest", "again"],
            )
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), rows)

    return F.arrow_udf(cut, CHUNK_DDL)(text)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each repeated passage in each row of `docs` (doc_id, text).

    first_word and n_words say where it stands, first_doc_id which document has
    any of it first. `n_repeated` are its words that stand earlier elsewhere,
    in a smaller doc_id or before in the text; a passage with none is the
    original. A null doc_id counts as the greatest. Texts that are null or have
    no repeated passage give no row.
    """
    pieces = docs.select(
        "doc_id", F.xxhash64("text").alias("_text"), F.explode(chunks(F.col("text"))).alias("c")
    ).select("doc_id", "_text", "c.*")
    copies = (
        pieces.groupBy("digest").agg(F.count("*").alias("_copies"), F.min("doc_id").alias("first_doc_id"))
        .where("_copies > 1").select("digest", "first_doc_id")
    )
    found = pieces.join(copies, "digest").withColumn("_later", F.col("again") | ~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
    # Rows with one doc_id and text have equal chunks, so any of those at one place can go to any of the rows.
    # A row number made up front would change when a task runs again on shuffled rows.
    same = Window.partitionBy("doc_id", "_text").orderBy("at")
    found = found.withColumn("_row", F.row_number().over(same) - F.rank().over(same))
    order = Window.partitionBy("doc_id", "_text", "_row").orderBy("at")
    broken = F.coalesce(F.lag(F.col("at") + F.col("n_words")).over(order) != F.col("at"), F.lit(True))
    runs = found.withColumn("_new", broken.cast("int")).withColumn("_run", F.sum("_new").over(order))
    return (
        runs.groupBy("doc_id", "_text", "_row", "_run").agg(
            F.min("at").alias("first_word"), F.sum("n_words").alias("n_words"),
            F.sum(F.when(F.col("_later"), F.col("n_words")).otherwise(0)).alias("n_repeated"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .where(F.col("n_words") >= least_words).drop("_text", "_row", "_run")
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repeated passages of all documents."""
    return repeated_passages(read_documents(spark, sf_dir).select("doc_id", "text"))

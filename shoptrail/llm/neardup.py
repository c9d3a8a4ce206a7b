"""Near-duplicate documents by banded minhashes.

Each text is the set of its word shingles. `HASHES` hash functions each keep
the smallest value they give a set, and two sets agree in such a minhash as
often as they overlap. Equal sets are taken together first.

* A document is listed under the hash of each `BAND` minhashes. Sets as similar
  as `SIMILARITY` miss each other in all lists once in ten million times, and
  unrelated ones hardly ever meet, however many documents there are.
* Pairs that meet in short lists are compared by size and by how many minhashes
  agree, and verified on the full sets.
* In a long list each document is compared with the first. Those that stay
  apart from the list's main component are then compared with the whole list,
  in blocks, so that no link is lost and no list is expanded into its pairs.

Components of the verified links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.graph import components

from .tables import checkpointed, read_documents, stored
from .words import Words, mix, shingles, text_blocks

SHINGLE_WORDS = 2
SIMILARITY = 80  # per cent
BAND = 4
HASHES = 32 * BAND
#: Minhashes that similar sets agree in at least: five deviations below the mean.
AGREEING = 78
#: Shingles that are hashed at a time.
HASHED_VALUES = 1 << 18
LONG_LIST = 64
BLOCK_ROWS = 1000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text; a text with fewer words is one shingle."""
    for data, offsets in text_blocks(texts):
        found = Words(data, offsets)
        words = found.fingerprints()
        its = shingles(words, size)
        for low, high in zip(found.bounds, found.bounds[1:]):
            if high - low >= size:
                yield np.unique(its[low : high - size + 1])
            else:
                yield shingles(words[low:high], high - low) if high > low else its[:0]


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value that each hash function gives each set, one row a set; no set may be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(x) for x in sets[:-1])])
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FACTORS], axis=1)


def band_values(least: np.ndarray) -> np.ndarray:
    """One value for each band of minhashes, told apart by its place."""
    bands = least.reshape(len(least), HASHES // BAND, BAND)
    out = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)
    for k in range(BAND):
        out = mix(out ^ bands[:, :, k])
    return out


def _runs(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Runs of whole sets with about `HASHED_VALUES` values."""
    run, n = [], 0
    for its in sets:
        run.append(its)
        n += len(its)
        if n >= HASHED_VALUES:
            yield run
            run, n = [], 0
    if run:
        yield run


def sketch(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """struct(n, digest, signature, bands): size of the set, a fingerprint of it,
    a byte of each minhash, and the values it is listed under."""

    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, digest, signatures, bands = [], [], [], []
            for run in _runs(shingle_sets(texts, size)):
                n += [len(its) for its in run]
                digest += [mix(its * np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64) for its in run]
                full = [its for its in run if len(its)]
                least = minhashes(full) if full else np.empty((0, HASHES), np.uint64)
                found = zip(least.astype(np.uint8), band_values(least).view(np.int64))
                for its in run:
                    signature, values = next(found) if len(its) else (None, None)
                    signatures.append(None if signature is None else signature.tobytes())
                    bands.append(values)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(n, pa.int64()), pa.array(np.array(digest, np.uint64).view(np.int64)),
                    pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["n", "digest", "signature", "bands"],
            )

    return F.arrow_udf(make, "struct<n: long, digest: long, signature: binary, bands: array<long>>")(text)


def _near_sizes(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY


def _agreeing(a: str, b: str) -> Column:
    """How many minhashes of two signatures agree."""

    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sides in batches:
            x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, HASHES) for side in sides)
            yield pa.array((x == y).sum(axis=1), pa.int64())

    return F.arrow_udf(count, "long")(a, b)


def likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and signatures do not rule them out."""
    for side in "ab":
        its = sets.select(F.col("id").alias(side), F.col("n").alias(f"_n{side}"), F.col("signature").alias(f"_{side}"))
        pairs = pairs.join(its, side)
    return pairs.where(_near_sizes("_na", "_nb")).where(_agreeing("_a", "_b") >= AGREEING).select("a", "b")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY * (len(a) + len(b) - shared)


def verified(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs whose full sets are similar enough. `texts` has id and text of all their documents."""

    def check(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array([similar(x, y) for x, y in zip(shingle_sets(a, size), shingle_sets(b, size))], pa.bool_())

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"_{side}")), side)
    return pairs.where(F.arrow_udf(check, "boolean")("_a", "_b")).select("a", "b")


def compare_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Links between the outer rows and all rows of each block (hub, i, j, id, component, outer, text)."""

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["component"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        sizes = np.array([len(x) for x in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        links = []
        for k in np.flatnonzero(table["outer"].to_numpy(zero_copy_only=False)):
            low, high = np.searchsorted(values, sets[k]), np.searchsorted(values, sets[k], "right")
            steps = np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            shared = np.bincount(owner[np.repeat(low, high - low) + steps], minlength=len(sets))
            near = (100 * shared >= SIMILARITY * (sizes + sizes[k] - shared)) & (own != own[k])
            for other in np.unique(own[near], return_index=True)[1]:
                links.append((ids[k], ids[near][other]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long")


def outer_links(lists: DataFrame, found: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Links that long lists still hide after `found` (id, component).

    Each list belongs to the component that most of it is in. Documents of other
    components meet all documents of that component's lists, in blocks of
    `BLOCK_ROWS` by `BLOCK_ROWS`.
    """
    rows = checkpointed(lists.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    parts = rows.groupBy("value", "component").agg(F.count("*").alias("n"))
    hubs = parts.groupBy("value").agg(F.max(F.struct("n", -F.col("component"))).alias("most"), F.count("*").alias("parts"))
    hubs = hubs.where("parts > 1").select("value", (-F.col("most")["col2"]).alias("hub"))
    met = checkpointed(rows.join(hubs, "value").select("hub", "id", "component").distinct())
    met = met.withColumn("outer", F.col("hub") != F.col("component"))
    blocks = met.groupBy("hub").agg(
        F.ceil(F.count_if("outer") / BLOCK_ROWS).cast("int").alias("outer_blocks"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("all_blocks"),
    )
    met = met.join(blocks, "hub")
    every = F.sequence(F.lit(0), F.col("outer_blocks") - 1)
    column = F.pmod(F.xxhash64("id"), "all_blocks").cast("int")
    inner = met.select("hub", "id", "component", F.explode(every).alias("i"), column.alias("j"), F.lit(False).alias("outer"))
    outer = met.where("outer").select(
        "hub", "id", "component", F.pmod(F.xxhash64("id"), "outer_blocks").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("j"), F.lit(True).alias("outer"),
    )
    cells = inner.unionByName(outer).groupBy("hub", "i", "j", "id", "component").agg(F.max("outer").alias("outer"))
    return compare_blocks(cells.join(texts, "id"), size)


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Linked documents share the smallest doc_id they reach, and that one is
    kept. Texts without words stand alone. Repeated rows count as copies.
    """
    own = checkpointed(docs.select("doc_id", sketch(F.col("text"), size).alias("s")).select("doc_id", "s.*"))
    sets = own.where("n > 0").groupBy("n", "digest").agg(F.min_by(F.struct("signature", "bands"), "doc_id").alias("s"), F.min("doc_id").alias("id"))
    sets = checkpointed(sets.select("n", "digest", "id", "s.*"))
    lists = sets.select("id", "n", F.explode("bands").alias("value")).repartition("value")
    lengths = lists.groupBy("value").agg(F.count("*").alias("length"), F.min("id").alias("first")).where("length > 1")
    lists = checkpointed(lists.join(lengths, "value"))
    short = lists.where(F.col("length") <= LONG_LIST)
    left = short.select("value", F.col("id").alias("a"), F.col("n").alias("a_n"))
    right = short.select("value", F.col("id").alias("b"), F.col("n").alias("b_n"))
    pairs = left.join(right, "value").where((F.col("a") < F.col("b")) & _near_sizes("a_n", "b_n")).select("a", "b")
    long = lists.where(F.col("length") > LONG_LIST)
    firsts = long.select(F.col("first").alias("a"), F.col("id").alias("b")).where("a < b")
    pairs = checkpointed(likely(pairs.unionByName(firsts).distinct(), sets))
    # Stored as a table its size is known, so that few ids are sent to the texts and not all texts to the ids.
    used = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(long.select("id")).distinct())
    texts = checkpointed(docs.select(F.col("doc_id").alias("id"), "text").join(used, "id"))
    links = checkpointed(verified(pairs, texts, size))
    found = components(links)
    more = checkpointed(outer_links(long.select("value", "id"), found, texts, size))
    found = components(links.unionByName(more))
    named = sets.select("n", "digest", "id").join(found, "id", "left").select(
        "n", "digest", F.coalesce("component", "id").alias("component_id")
    )
    return own.join(named, ["n", "digest"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, size: int) -> DataFrame:
    """The rows of `docs` that are kept; of repeated rows with one doc_id all are."""
    dropped = near_duplicates(docs.select("doc_id", "text"), size).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, sf_dir).select("doc_id", "text"))

"""Benchmark items found in documents by greedy string tiling.

A document and an item are compared where they share a seed, a run of
`SEED_WORDS` words. From the shared seeds the longest runs that both have are
marked again and again, each word once, until none is as long as a seed. The
marked share of the item tells whether the document holds it, in whatever
order its passages stand.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, read_table
from .words import BY_SYMBOL, Words, shingles, text_blocks

SEED_WORDS = 5
COVERAGE = 0.5
#: Benchmark items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000

LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32())]))
LEAK_DDL = "array<struct<item_id: long, coverage: double, n_tiles: int>>"


def tile(seeds: list[tuple[int, int]], size: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in text, place in item, words) from shared seeds.

    Seeds in a row on one diagonal make up a longer match. The longest match
    goes first, of equal ones the earliest; what earlier tiles have taken is
    cut out of a match, and its parts stay in the race.
    """
    matches, runs = [], {}
    for at, of in sorted(seeds):
        start = runs.get((at - 1, of - 1), (at, of))
        runs.pop((at - 1, of - 1), None)
        runs[at, of] = start
    for (at, of), (first, first_of) in runs.items():
        matches.append((first - at - size, first, first_of))
    heapq.heapify(matches)
    taken, covered, tiles = set(), set(), []
    while matches:
        length, at, of = heapq.heappop(matches)
        free = [at + k not in taken and of + k not in covered for k in range(-length)]
        if all(free):
            taken.update(range(at, at - length))
            covered.update(range(of, of - length))
            tiles.append((at, of, -length))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= size:
                    heapq.heappush(matches, (start - k, at + start, of + start))
                start = None
    return tiles


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.fill_null(""))


class Items:
    """Seeds of benchmark items, sorted for look-up. Items shorter than a seed have none."""

    def __init__(self, ids: list[int], texts: list[str], size: int = SEED_WORDS) -> None:
        self.ids, self.size, self.lengths, seeds, owners = ids, size, [], [], []
        for data, offsets in text_blocks(_lowered(pa.array(texts, pa.large_string()))):
            found = Words(data, offsets, BY_SYMBOL)
            words = found.fingerprints()
            for low, high in zip(found.bounds, found.bounds[1:]):
                its = shingles(words[low:high], size)
                seeds.append(its)
                owners.extend((len(self.lengths), k) for k in range(len(its)))
                self.lengths.append(int(high - low))
        seeds = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], [owners[k] for k in order]

    def leaks(self, texts: pa.Array, coverage: float) -> list[list[tuple[int, float, int]]]:
        """For each text the items of which it holds the given share of words."""
        out = []
        for data, offsets in text_blocks(_lowered(texts)):
            found = Words(data, offsets, BY_SYMBOL)
            its = shingles(found.fingerprints(), self.size)
            first = np.searchsorted(self.seeds, its)
            hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == its)
            ends = np.searchsorted(hits, np.maximum(found.bounds - (self.size - 1), 0))
            for k in range(len(offsets) - 1):
                low = found.bounds[k]
                out.append(self._covered(hits[np.searchsorted(hits, low) : ends[k + 1]], low, its, first, coverage))
        return out

    def _covered(self, hits, low, its, first, coverage) -> list[tuple[int, float, int]]:
        shared = defaultdict(list)
        for at in hits.tolist():
            k = first[at]
            while k < len(self.seeds) and self.seeds[k] == its[at]:
                item, of = self.owners[k]
                shared[item].append((at - int(low), of))
                k += 1
        leaks = []
        for item, seeds in shared.items():
            tiles = tile(seeds, self.size)
            share = sum(length for *_, length in tiles) / self.lengths[item]
            if share >= coverage:
                leaks.append((self.ids[item], share, len(tiles)))
        return sorted(leaks)


def leaked_items(text: Column, items: Items, coverage: float = COVERAGE) -> Column:
    """For each text an array of the items it holds; empty for a null text."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = items.leaks(texts, coverage) if len(items.seeds) else [[]] * len(texts)
            names = [f.name for f in LEAK_TYPE.value_type]
            yield pa.array([[dict(zip(names, leak)) for leak in leaks] for leaks in found], LEAK_TYPE)

    return F.arrow_udf(find, LEAK_DDL)(text)


def item_passes(benchmark: DataFrame, per_pass: int = ITEMS_PER_PASS) -> Iterator[Items]:
    """The items with a text in groups of a bounded size, as a query set for all documents."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    ids, texts = [], []
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        if len(ids) == per_pass:
            yield Items(ids, texts)
            ids, texts = [], []
    if ids:
        yield Items(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """`docs` with an array `leaks` of the benchmark items in each text.

    The documents are read once however many items there are, and are never
    shuffled. Extra columns stay; `leaks` is replaced if there is one.
    """
    found = [leaked_items(F.col("text"), items, coverage) for items in item_passes(benchmark)]
    none = F.from_json(F.lit("[]"), LEAK_DDL)
    return docs.withColumn("leaks", reduce(F.concat, found, none) if found else none)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item."""
    return find_leaks(docs.withColumn("_kept", F.struct(*docs.columns)), benchmark).where("size(leaks) = 0").select("_kept.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

"""Spelling variants: words one letter apart, and the common form behind a rare one.

The words of a corpus are arranged in a trie by how many letters they have of
each group of letters, one group a level. One inserted, deleted or replaced
letter gives a word at most one letter more in one group and one fewer in
another. So a search goes down all branches that a surplus of one and a deficit
of one can pay for, and compares the words in the leaves that it reaches.

The upper levels of the trie deal the words out to tasks, each of which builds
the branches below. A branch with very many words is built in several parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count, product
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, read_documents, stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_WORD = 7
LEAST_USES = 2
#: How many times as frequent a form is than its variant, at least.
TIMES_AS_FREQUENT = 10
#: One in so many runs of a document loses a letter.
SLIP_RATE = 31
#: Letters whose code points leave the same rest are one group; the frequent ones fall apart.
GROUPS = 16
#: Letters whose groups are the first levels of the trie, since words differ in them the most.
FIRST_LETTERS = "eaintors"
#: Levels of the trie that deal words out.
UPPER_LEVELS = 4
#: Words in one part of a branch, about.
PART_WORDS = 100_000
#: Words of a node that are compared at once, not level by level.
LEAF_WORDS = 20

_first = [ord(letter) % GROUPS for letter in FIRST_LETTERS]
LEVELS = [*_first, *(group for group in range(GROUPS) if group not in _first)]
#: Ways to spend the budget on the upper levels. The opposite of each leads back, so half of them do.
STEPS = [
    step
    for step in product((-1, 0, 1), repeat=UPPER_LEVELS)
    if step.count(1) <= 1 and step.count(-1) <= 1 and step >= (0,) * UPPER_LEVELS
]
FOUND = "word string, n long, n_near long, best struct<below: long, word: string>"


def letter_runs(text: Column) -> Column:
    """Each run of letters in a text, A to Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]+)"), F.lit(1))


def with_slips(run: Column, document: Column, rate: int = SLIP_RATE) -> Column:
    """A run of letters that lost one in some documents, as typing does.

    The document and the run alone decide whether, and which.
    """
    key = F.crc32(F.concat(F.coalesce(document.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (key % F.length(run)).cast("int")
    return F.when(key % rate == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def group_counts(words: list[str]) -> np.ndarray:
    """How many letters each word has of each group, in the order of the levels; a row for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), int, len(words)))
    counts = np.bincount(rows * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS)
    return counts.reshape(-1, GROUPS)[:, LEVELS].astype(np.int16)


def word_halves(words: list[str]) -> np.ndarray:
    """Hashes of both halves of each word, as it is and as if it had one letter fewer."""
    sizes = [(len(word) // 2, (len(word) - 1) // 2) for word in words]
    halves = [[(hash(w[:n]), hash(w[len(w) - n :])) for n in size] for w, size in zip(words, sizes)]
    return np.array(halves, np.int64).reshape(len(words), 2, 2)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next(compress(count(), map(ne, a, b)), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class Trie:
    """Words by their letter counts below the upper levels.

    Words with the same counts down to some level stand side by side in the
    order of all counts, so a node is a range of rows.
    """

    def __init__(self, words: list[str], uses: list[int]) -> None:
        counts = group_counts(words)[:, UPPER_LEVELS:]
        order = np.lexsort(counts.T[::-1])
        self.counts = counts[order]
        self.words = [(words[i], uses[i]) for i in order]
        self.halves = word_halves(words)[order]
        self.sizes = np.array([len(word) for word, _ in self.words])

    def reached(self, counts: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of asking words and words here whose letter counts the budget allows.

        `counts` are those of the asking words. `more` and `fewer` are what each
        has left to spend: letters that a found word may have more, and fewer,
        of one group. All words that still can pay go down a branch together.
        """
        nodes = [(0, 0, len(self.words), np.arange(len(counts)), more, fewer)]
        while nodes:
            level, start, end, asking, more, fewer = nodes.pop()
            if end - start <= LEAF_WORDS or level == self.counts.shape[1]:
                gaps = self.counts[start:end, level:] - counts[asking, None, level:]
                paid = (np.maximum(gaps, 0).sum(2) <= more[:, None]) & (np.maximum(-gaps, 0).sum(2) <= fewer[:, None])
                who, found = np.nonzero(paid)
                yield asking[who], found + start
                continue
            own = self.counts[start:end, level]
            starts = [start, *(np.flatnonzero(np.diff(own)) + start + 1), end]
            wanted = counts[asking, level]
            for low, high in zip(starts, starts[1:]):
                gap = self.counts[low, level] - wanted
                go = np.flatnonzero((gap <= more) & (-gap <= fewer))
                if len(go):
                    gap = gap[go]
                    nodes.append((level + 1, low, high, asking[go], more[go] - np.maximum(gap, 0), fewer[go] - np.maximum(-gap, 0)))

    def near(self, words: list[str], more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places of asking words and of words here that are one letter apart, each pair once."""
        halves, sizes = word_halves(words), np.array([len(word) for word in words])
        # Words with the whole budget left belong to this branch, and would meet from both sides.
        inside = ((more + fewer) == 2).tolist()
        for asking, found in self.reached(group_counts(words)[:, UPPER_LEVELS:], more, fewer):
            # One letter leaves a half of the shorter word as it is.
            longer = sizes[asking] - self.sizes[found]
            same = halves[asking, (longer > 0).astype(int)] == self.halves[found, (longer < 0).astype(int)]
            alike = np.flatnonzero(same.any(1))
            for at, row in zip(asking[alike].tolist(), found[alike].tolist()):
                word, other = words[at], self.words[row][0]
                if not (inside[at] and word > other) and one_letter_apart(word, other):
                    yield at, row


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, branch by branch, as far as they are found; a branch's own words come before those that ask."""
    branch, words, uses, trie = None, [], [], None
    for batch in batches:
        rows = batch.to_pydict()
        asks = np.array(batch.column("more").is_valid())
        same = np.array([a == b for a, b in zip(rows["branch"], rows["branch"][1:])], bool)
        edges = np.flatnonzero(~same | (asks[1:] != asks[:-1])) + 1
        near: dict[tuple[str, int], list[tuple[int, str]]] = defaultdict(list)
        for start, end in zip([0, *edges], [*edges, len(asks)]):
            if start == end:
                continue
            if rows["branch"][start] != branch:
                branch, words, uses, trie = rows["branch"][start], [], [], None
            if not asks[start]:
                words += rows["word"][start:end]
                uses += rows["n"][start:end]
                continue
            trie = trie or Trie(words, uses)
            budget = (np.array(rows[name][start:end], np.int16) for name in ("more", "fewer"))
            for at, row in trie.near(rows["word"][start:end], *budget):
                one, other = (rows["word"][start + at], rows["n"][start + at]), trie.words[row]
                near[one].append((-other[1], other[0]))
                near[other].append((-one[1], one[0]))
        if near:
            best = [dict(zip(("below", "word"), min(found))) for found in near.values()]
            yield pa.record_batch({
                "word": pa.array([word for word, _ in near], pa.string()),
                "n": pa.array([n for _, n in near], pa.int64()),
                "n_near": pa.array(map(len, near.values()), pa.int64()),
                "best": pa.array(best, pa.struct([("below", pa.int64()), ("word", pa.string())])),
            })


def _upper_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for words in batches:
        yield pa.array(group_counts(words.to_pylist())[:, :UPPER_LEVELS].tolist(), pa.list_(pa.int32()))


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """For each of the distinct `words` (word, n) that has any one letter apart: how many
    (n_near), and the most frequent (best.word; of equals the first in code-point order)."""
    placed = stored(words.select("word", "n", F.arrow_udf(_upper_counts, "array<int>")(F.col("word")).alias("at")))
    parts = placed.groupBy("at").agg(F.ceil(F.count("*") / part_words).cast("int").alias("parts"))
    n_parts = F.coalesce("parts", F.lit(1))
    own = placed.join(parts.filter("parts > 1"), "at", "left").select(
        "at", F.pmod(F.xxhash64("word"), n_parts).cast("int").alias("part"), "word", "n",
        F.lit(None).cast("int").alias("more"), F.lit(None).cast("int").alias("fewer"),
    )
    steps = F.explode(F.array(*(F.array(*map(F.lit, step)) for step in STEPS)))
    asked = placed.select("word", "n", "at", steps.alias("step")).select(
        F.zip_with("at", "step", lambda a, b: a + b).alias("at"),
        "word", "n",
        (1 - F.array_contains("step", 1).cast("int")).alias("more"),
        (1 - F.array_contains("step", -1).cast("int")).alias("fewer"),
    )
    # Only branches that hold words are asked.
    asked = asked.join(parts, "at").select(
        "at", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "word", "n", "more", "fewer"
    )
    rows = own.unionByName(asked).select(F.to_json(F.struct("at", "part")).alias("branch"), "word", "n", "more", "fewer")
    found = rows.repartition("branch").sortWithinPartitions("branch", F.col("more").asc_nulls_first()).mapInArrow(_search, FOUND)
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the form that the chain of forms ends at.

    Each pass doubles how far every word has come.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left"))
        if moved.filter(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT, part_words: int = PART_WORDS) -> DataFrame:
    """Group variants of distinct words (word, n) under their common form.

    `form` is the most frequent word one letter apart, if it is `times` as
    frequent at least, and `form_n` its count; else both are null. `root` is
    where the forms lead in the end, the word itself if nowhere. No words give
    no rows.
    """
    words = stored(words.select("word", "n"))
    near = near_words(words, part_words).withColumn("form_n", -F.col("best.below"))
    common = F.col("form_n") >= F.col("n") * times
    near = stored(near.select("word", "n_near", F.when(common, F.col("best.word")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")))
    roots = last_forms(near.filter(F.col("form").isNotNull()))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def word_uses(docs: DataFrame, shortest: int = SHORTEST_WORD, least: int = LEAST_USES) -> DataFrame:
    """Words of all texts that are long and frequent enough, with their count n."""
    runs = docs.select("doc_id", F.explode(letter_runs(F.col("text"))).alias("run")).filter(F.length("run") >= shortest)
    words = runs.select(with_slips(F.col("run"), F.col("doc_id")).alias("word")).filter(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def document_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_uses(read_documents(spark, sf_dir)))

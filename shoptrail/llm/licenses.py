"""Licence notices found by an exact set-similarity join.

Words are ordered by how often all documents have them, rarest first. A block
of text can hold enough of a template's words only if it has one of the few
rarest, so only the surroundings of such words are compared. What is left of
the template after the word that was met, and the length of the block, rule
out more of them before words are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents
from .words import BY_SPACE, BY_SYMBOL, Words, text_blocks

CONTAINMENT = 0.9

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Notices of common licences, found by the share of their words in a block.
TEMPLATES = (
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("creative commons attribution license", "cc-by"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    (
        "this program is free software you can redistribute it and or modify it under the terms of the "
        "gnu general public license as published by the free software foundation",
        "gpl",
    ),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files",
        "mit",
    ),
    (
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        "bsd",
    ),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without "
        "fee is hereby granted",
        "isc",
    ),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)

REPORT_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])
REPORT_DDL = (
    "struct<n_words: long, n_base: long, first_word: long, last_word: long, "
    "base_labels: string, labels: string, score: double>"
)


def hashed_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), BY_SYMBOL).fingerprints()


@dataclass
class Index:
    """Phrases and templates by their rarest words."""

    frequency: dict[int, int]
    phrases: tuple[tuple[str, str], ...] = PHRASES
    templates: tuple[tuple[str, str], ...] = TEMPLATES
    threshold: float = CONTAINMENT
    #: For a word, the phrases that it is the rarest of: (words, its place, label).
    anchors: dict[int, list] = field(default_factory=dict)
    #: For a word, the templates it is in the prefix of: (words, rank of the word, label).
    prefixes: dict[int, list] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rank = lambda word: (self.frequency.get(word, 0), word)
        for phrase, label in self.phrases:
            words = hashed_words(phrase)
            at = min(range(len(words)), key=lambda k: rank(int(words[k])))
            self.anchors.setdefault(int(words[at]), []).append((words, at, label))
        for template, label in self.templates:
            words = sorted({int(w) for w in hashed_words(template)}, key=rank)
            for at, word in enumerate(words[: len(words) - self.needed(words) + 1]):
                self.prefixes.setdefault(word, []).append((frozenset(words), at, label))
        self.keys = np.array(sorted({*self.anchors, *self.prefixes}), np.uint64)

    def needed(self, words: list | frozenset) -> int:
        return math.ceil(self.threshold * len(words) - 1e-9)

    def find(self, words: np.ndarray, paragraphs: np.ndarray, hits: np.ndarray) -> tuple[list, dict]:
        """Places of phrases [(start, label)] and {label: containment} of templates in one text.

        A template is looked for in the words around a hit, in the same paragraph.
        """
        places, found = [], {}
        for at in hits.tolist():
            word = int(words[at])
            for phrase, k, label in self.anchors.get(word, ()):
                start = at - k
                if start >= 0 and np.array_equal(words[start : start + len(phrase)], phrase):
                    places.append((start, label))
            for template, rank, label in self.prefixes.get(word, ()):
                reach, needed = 2 * len(template), self.needed(template)
                low, high = max(0, at - reach), at + reach + 1
                block = words[low:high][paragraphs[low:high] == paragraphs[at]]
                if len(template) - rank < needed or len(block) < needed:
                    continue
                share = len(template.intersection(block.tolist())) / len(template)
                if share >= self.threshold - 1e-9:
                    found[label] = max(found.get(label, 0.0), share)
        return places, found


def _known(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which words are among the sorted keys."""
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return keys[at] == words


def empty_lines(data: np.ndarray) -> np.ndarray:
    """Where lines of white space alone end; notices are wrapped, so other line breaks part nothing."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(np.flatnonzero(~BY_SPACE[data]), breaks)
    return breaks[1:][before[1:] == before[:-1]]


def word_frequency(docs: DataFrame, vocabulary: list[int]) -> dict[int, int]:
    """How often all texts have each of the given words."""
    keys = np.array(sorted(vocabulary), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            for data, offsets in text_blocks(batch.column(0)):
                words = Words(data, offsets, BY_SYMBOL).fingerprints()
                total += np.bincount(np.searchsorted(keys, words[_known(words, keys)]), minlength=len(keys))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(keys)), "n": total})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    return {int(keys[word]): n for word, n in rows}


def license_report(text: Column, index: Index) -> Column:
    """A struct on each text: words, places of phrases, labels and score.

    `score` is 1 where a phrase stands, else the largest share of a template's
    words that a block has. A null text has no words.
    """

    def report(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for data, offsets in text_blocks(texts):
                found = Words(data, offsets, BY_SYMBOL)
                words = found.fingerprints()
                hits = np.flatnonzero(_known(words, index.keys))
                breaks = empty_lines(data)
                ends = np.searchsorted(hits, found.bounds)
                for k, (low, high) in enumerate(zip(found.bounds, found.bounds[1:])):
                    places, shares = [], {}
                    if ends[k] < ends[k + 1]:
                        paragraphs = np.searchsorted(breaks, found.starts[low:high])
                        places, shares = index.find(words[low:high], paragraphs, hits[ends[k] : ends[k + 1]] - low)
                    starts, base = [p for p, _ in places], {label for _, label in places}
                    rows.append((
                        int(high - low), len(places), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | shares.keys())),
                        1.0 if base else max(shares.values(), default=0.0),
                    ))
            columns = list(zip(*rows)) or [()] * len(REPORT_TYPE)
            yield pa.StructArray.from_arrays(
                [pa.array(column, f.type) for column, f in zip(columns, REPORT_TYPE)], fields=list(REPORT_TYPE)
            )

    return F.arrow_udf(report, REPORT_DDL)(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """`docs` with a struct `license` on each text."""
    vocabulary = sorted({int(w) for text, _ in (*PHRASES, *TEMPLATES) for w in hashed_words(text)})
    return docs.withColumn("license", license_report(F.col("text"), Index(word_frequency(docs, vocabulary))))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(read_documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "license.*")

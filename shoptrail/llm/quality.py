"""Quality rules as a short-circuit cascade of SQL expressions.

A rule is a condition that rejects a text. Rules are timed on a bounded
sample, and those that reject most for their cost come first; the first that
holds ends the work on a text. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rows on which rules are timed.
SAMPLE_ROWS = 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _spaced(text: Column) -> Column:
    return F.translate(_text(text), "\t\n\x0b\x0c\r", "     ")


def words(text: Column) -> Column:
    return F.array_remove(F.split(_spaced(text), " "), "")


def word_chars(text: Column) -> Column:
    return F.length(F.translate(_text(text), " \t\n\x0b\x0c\r", "")).cast("long")


def symbol_count(text: Column) -> Column:
    return (F.length(_text(text)) - F.length(F.translate(_text(text), SYMBOLS, ""))).cast("long")


def shouted_chars(text: Column) -> Column:
    """Capital letters of ASCII."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.length(_text(text)) - F.length(F.translate(_text(text), capitals, ""))).cast("long")


def stuttered_words(words: Column) -> Column:
    """Words that equal the word before them."""
    return F.size(F.filter(words, lambda word, at: (at > 0) & (F.get(words, at - 1) == word))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(_text(text), "\n"), lambda line: F.length(F.trim(_spaced(line))) > 0)
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside a run of `window` words that the text has twice or more."""

    def covered(grams: Column) -> Column:
        places = F.array_sort(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))

        def repeats(rows: Column) -> Column:
            def twice(row: Column, k: Column) -> Column:
                same_before = (k > 0) & (F.get(rows, k - 1)["gram"] == row["gram"])
                return same_before | F.coalesce(F.get(rows, k + 1)["gram"] == row["gram"], F.lit(False))

            return F.transform(F.filter(rows, twice), lambda row: row["at"])

        def add(sofar: Column, at: Column) -> Column:
            more = F.least(F.lit(window), at - sofar["last"])
            return F.struct((sofar["total"] + more).alias("total"), at.alias("last"))

        start = F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last"))
        return F.aggregate(F.array_sort(_let(places, repeats)), start, add, lambda x: x["total"])

    def grams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(window))))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    counted = _let(
        _let(hashes, grams), lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0)
    )
    return F.when(F.size(words) > window, counted).otherwise(0).cast("long")


@dataclass(frozen=True)
class Rule:
    """`rejects` is true for a text that the rule turns away."""

    name: str
    rejects: Column
    seconds: float = 0.0
    rejected: float = 0.0

    @property
    def worth(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def text_measures(text: Column) -> dict[str, Column]:
    """Each measure as an expression on the text itself."""
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": symbol_count(text),
        "n_shouted": shouted_chars(text),
        "n_stuttered": _let(words(text), stuttered_words),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": _let(words(text), repeated_words),
    }


def quality_rules(measures: dict[str, Column]) -> list[Rule]:
    """The rules over measures, which may be expressions or columns."""
    n = measures["n_words"]
    return [
        Rule("few_words", n < 20),
        Rule("repeated_words", 100 * measures["n_repeat_words"] > 30 * n),
        Rule("symbols", 100 * measures["n_symbols"] > 30 * n),
        Rule("shouting", 100 * measures["n_shouted"] > 50 * measures["word_chars"]),
        Rule("stuttering", 100 * measures["n_stuttered"] > 30 * n),
        Rule("word_length", (measures["word_chars"] > 40 * n) | (measures["word_chars"] < 2 * n)),
    ]


def by_worth(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules with their seconds and rejected share on a sample, best first."""
    timed = []
    for rule in rules:
        began = time.perf_counter()
        share = sample.agg(F.avg(rule.rejects.cast("double"))).first()[0]
        timed.append(replace(rule, seconds=time.perf_counter() - began, rejected=share or 0.0))
    return sorted(timed, key=lambda rule: -rule.worth)


def rejected_by_any(rules: list[Rule]) -> Column:
    """Whether a rule rejects the row; later rules run only where earlier ones pass."""
    first, *rest = rules
    return reduce(lambda cases, rule: cases.when(rule.rejects, True), rest, F.when(first.rejects, True)).otherwise(False)


def ordered_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The quality rules on column `text`, ordered on the first rows of `docs`."""
    sample = docs.select("text").limit(sample_rows).persist()
    try:
        sample.count()
        return by_worth(sample, quality_rules(text_measures(F.col("text"))))
    finally:
        sample.unpersist()


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that no rule rejects. A null text has no words."""
    return docs.where(~rejected_by_any(ordered_rules(docs)))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = read_documents(spark, sf_dir)
    names = [rule.name for rule in ordered_rules(docs)]
    measured = docs.select("doc_id", "text", words(F.col("text")).alias("_words"))
    text = text_measures(F.col("text")) | {
        "n_words": F.size("_words").cast("long"),
        "n_stuttered": stuttered_words(F.col("_words")),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    measured = measured.select("doc_id", *(column.alias(name) for name, column in text.items()))
    rules = {rule.name: rule for rule in quality_rules({name: F.col(name) for name in text})}
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (rules["few_words"].rejects | rules["repeated_words"].rejects).alias("base_failed"),
        (~rejected_by_any([rules[name] for name in names])).alias("kept"),
    )

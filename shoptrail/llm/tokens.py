"""Exact token counts at every prefix of a text.

In a byte-pair encoding, the last token of a prefix is the one that follows
the last token of some shorter prefix without merging with it. So the count at
a prefix is the count at that shorter prefix plus one, and one pass over a
text gives the counts of all its prefixes. No piece of the vocabulary runs
past the start of a word, so the pass is made once for each different word and
its counts are added up along the text.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
#: Words kept between texts by each task's process.
CACHED_WORDS = 400_000
#: Prefixes of words kept likewise.
CACHED_PREFIXES = 1_000_000
#: Characters of a word kept between texts at most. The prefixes of a longer one would
#: take memory by the square of its length.
CACHED_LENGTH = 64


@dataclass
class Vocabulary:
    """Merge ranks of a byte-pair model whose pieces start at most one word."""

    ranks: dict[str, float]

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ranks), default=1)
        self.words: dict[str, int] = {}
        self.prefixes: dict[str, tuple[int, str]] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.neighbours = {piece[i : i + 2] for piece in self.ranks for i in range(len(piece) - 1)}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a sentencepiece model; raises if its pieces may cross words."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i)] = -model.get_score(i)
        if any(SPACE in piece.lstrip(SPACE) or piece.startswith(SPACE * 2) and piece.strip(SPACE) for piece in pieces):
            raise ValueError(f"{path}: pieces cross words, so words can't be counted apart")
        return cls(pieces)

    def _halves(self, token: str) -> tuple[str, str]:
        """The two parts that merge into a token last."""
        parts, ranks = list(token), self.ranks
        while len(parts) > 2:
            joined = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a token as it grows, each with the rank that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, ends = [], math.inf
            while True:
                known.append((token, ends))
                if len(token) == 1:
                    break
                ends = self.ranks[token]
                token = self._halves(token)[side]
            known.reverse()
            self.edges[side][known[-1][0]] = known
        return known

    def apart(self, left: str, right: str) -> bool:
        """Whether two tokens side by side stay as they are.

        As both grow from single characters, the parts at their border must
        never merge with each other before one merges into its own token.
        Of equal ranks, the merge further left comes first.
        """
        lefts, rights, ranks = self._edge(left, 1), self._edge(right, 0), self.ranks
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = ranks.get(a + b, math.inf)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _ended(self, word: str) -> tuple[int, str]:
        """Tokens of a word and the last of them; every prefix is kept for the next word."""
        known = self.prefixes
        if word in known:
            return known[word]
        if len(known) >= CACHED_PREFIXES:
            known.clear()
        if not known:
            known[""] = (0, "")
        done = max(0, len(word) - 1)
        while word[:done] not in known:
            done -= 1
        before = lambda start: known[word[:start]]
        for end in range(done + 1, len(word) + 1):
            known[word[:end]] = self._next(word, end, before)
        return known[word]

    def _next(self, word: str, end: int, before: Callable[[int], tuple[int, str]]) -> tuple[int, str]:
        """Tokens of the prefix up to `end` and the last of them, from those of shorter prefixes."""
        ranks = self.ranks
        for start in range(max(0, end - self.longest), end):
            token = word[start:end]
            in_vocabulary = token in ranks
            if in_vocabulary or start == end - 1:
                count, last = before(start)
                if start == 0 or self.apart(last, token):
                    return count + (1 if in_vocabulary else len(token.encode())), token
        raise ValueError(f"no token ends at character {end}")

    def _long_counts(self, word: str) -> array:
        """Tokens of each prefix of a long word, from the empty one on; none is kept for other words."""
        counts, sizes = array("q", [0]), array("q", [0])
        before = lambda start: (counts[start], word[start - sizes[start] : start])
        for end in range(1, len(word) + 1):
            count, last = self._next(word, end, before)
            counts.append(count)
            sizes.append(len(last))
        return counts

    def word_counts(self, word: str) -> Sequence[int]:
        """Tokens of each prefix of a word, from the empty one on."""
        if len(word) > CACHED_LENGTH:
            return self._long_counts(word)
        return [self._ended(word[:end])[0] for end in range(len(word) + 1)]

    def word_total(self, word: str) -> int:
        """Tokens of a whole word, from those of its parts."""
        count = self.words.get(word)
        if count is None:
            count = sum(
                self._ended(part)[0] if len(part) <= CACHED_LENGTH else self._long_counts(part)[-1]
                for part in self.split(word)
            )
            if len(word) <= CACHED_LENGTH:
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                self.words[word] = count
        return count

    def split(self, word: str) -> list[str]:
        """A word cut where no piece has the two characters side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of each prefix of a text; entry i is for its first i characters.

        A text gets a space in front before it is encoded, which the first
        character shares.
        """
        if not text:
            return np.zeros(1, np.int64)
        out, total = [np.zeros(1, np.int64)], 0
        for k, word in enumerate(split_words(text)):
            counts = np.array(self.word_counts(word), np.int64) + total
            out.append(counts[2:] if k == 0 else counts[1:])
            total = int(counts[-1])
        return np.concatenate(out)


def split_words(text: str) -> list[str]:
    """A text in pieces that are encoded apart: runs of spaces, each with what follows."""
    words = text.replace(SPACE, " ").split(" ")
    out, spaces = [], 1
    for word in words:
        if word:
            out.append(SPACE * spaces + word)
            spaces = 1
        else:
            spaces += 1
    if spaces > 1:
        out.append(SPACE * (spaces - 1))
    return out


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(path: str) -> Vocabulary:
    if path not in _loaded:
        _loaded[path] = Vocabulary.load(path)
    return _loaded[path]


def _counter(path: str, of: Callable[[Vocabulary, str], object], kind: pa.DataType) -> Callable:
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(path)
        for texts in batches:
            yield pa.array([of(vocabulary, text.as_py() or "") for text in texts], kind)

    return count


def text_total(vocabulary: Vocabulary, text: str) -> int:
    """Tokens of a whole text."""
    return sum(map(vocabulary.word_total, split_words(text))) if text else 0


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of each text; null counts as empty. Every worker needs the model at this path."""
    return F.arrow_udf(_counter(model_path, text_total, pa.int64()), "long")(text)


def prefix_token_counts(text: Column, model_path: str) -> Column:
    """For each text an array: entry i has the tokens of its first i characters.

    It answers how long a text may be for a budget, and how many tokens any cut
    leaves, without encoding it again.
    """
    return F.arrow_udf(
        _counter(model_path, lambda v, text: v.prefix_counts(text).tolist(), pa.list_(pa.int64())), "array<long>"
    )(text)


def within_budget(counts: Column, budget: int) -> Column:
    """The most characters whose tokens, from `prefix_token_counts`, fit the budget."""
    places = F.transform(counts, lambda n, at: F.when(n <= budget, at))
    return F.array_max(places)


def document_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Bytes and tokens of every document, and whether they are over the limit.

    The model is looked for in the folder TOKENIZER_DIR unless a path is given.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_documents(spark, sf_dir)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)

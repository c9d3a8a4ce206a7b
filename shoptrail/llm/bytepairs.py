"""Byte-level byte-pair encoding of whole texts, and back to bytes.

A text is cut by the vocabulary's split pattern and each piece is encoded by
itself. A sequence of tokens is the one that merging gives exactly if every two
neighbours in it, merged by themselves, stay as they are. So a piece is read
from left to right: take the longest token that the automaton finds, go on if
it may stand beside the one before, else try the next shorter one, and step
back when none is left. What may stand side by side is kept, and no place is
tried again once it led nowhere, so the time is linear in the text.

The automaton works on characters, so bytes are mapped to the characters of
Latin-1, one each.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents
from .tokens import Vocabulary

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are cut before they are encoded, as the vocabulary's publisher states it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces, and pairs of tokens, that each task's process keeps at most; of pieces, as many older ones besides.
KEPT_ENTRIES = 100_000
#: Characters of a piece that is kept, at most.
KEPT_LENGTH = 40
#: Characters of a text that are cut into pieces at a time, about.
STRETCH = 1 << 20


class _Pieces(dict):
    """Packed ids by piece of text; a new piece is encoded when first asked for.

    When it is full, all pieces become old ones. Those asked for again come back,
    and the rest go when it is full the next time.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode
        self.old: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece) or self.encode(piece)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_ENTRIES:
                self.old = dict(self)
                self.clear()
            self[piece] = ids
        return ids


@dataclass
class BytePairs:
    """Encoder and decoder for one vocabulary of byte strings and their ranks.

    Every single byte must have a rank.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        import regex

        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("a byte-level vocabulary needs a rank for each byte")
        self.by_text = {token.decode("latin-1"): rank for token, rank in self.ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.by_text))
        self.cut = regex.compile(self.pattern).findall
        # No piece crosses a single space with something else on both sides.
        self.border = regex.compile(r"(?<=\S) (?=\S)")
        self.beside: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}
        self.pieces = _Pieces(self._piece_ids)

    # Decoding alone needs neither of these.
    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for token in self.by_text:
            automaton.add_word(token, len(token))
        automaton.make_automaton()
        return automaton

    @cached_property
    def borders(self) -> Vocabulary:
        return Vocabulary(self.by_text)

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """From a file with a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))})

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging the pair of lowest rank over and over."""
        parts, ranks = list(text), self.by_text
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[at] + parts[at + 1] not in ranks:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether a token may follow another, or begin a piece if there is none before."""
        pair = left, right
        known = self.beside.get(pair)
        if known is None:
            if len(self.beside) >= KEPT_ENTRIES:
                self.beside.clear()
            known = self.fits("", right) and self.borders.apart(left, right) if left else self.merged(right) == [right]
            self.beside[pair] = known
        return known

    def _longest(self, text: str, at: int) -> str:
        return text[at : next(self.automaton.iter_long(text, at, min(at + self.longest, len(text))))[0] + 1]

    def _shorter(self, token: str) -> str:
        """The longest token that a token starts with, other than itself; empty if there is none."""
        known = self.shorter.get(token)
        if known is None:
            size = len(token) - 1
            while size and token[:size] not in self.by_text:
                size -= 1
            known = self.shorter[token] = token[:size]
        return known

    def split(self, text: str) -> list[str]:
        """The tokens of a piece, its bytes given as Latin-1 characters."""
        if text in self.by_text:
            return [text]
        found: list[str] = []
        known, size = self.beside.get, len(text)
        at, last, dead = 0, "", bytearray(size + 1)
        token = self._longest(text, 0)
        while True:
            end = at + len(token)
            if not dead[end]:
                fits = known((last, token))
                if fits or fits is None and self.fits(last, token):
                    found.append(token)
                    if end == size:
                        return found
                    at, last, token = end, token, self._longest(text, end)
                    continue
            token = self._shorter(token)
            while not token:
                dead[at] = 1
                found.pop()
                at -= len(last)
                token = self._shorter(last)
                last = found[-1] if found else ""

    def _piece_ids(self, piece: str) -> bytes:
        return array("I", map(self.by_text.__getitem__, self.split(piece.encode().decode("latin-1")))).tobytes()

    def _stretches(self, text: str) -> Iterator[str]:
        """A long text in parts whose pieces are those of the whole."""
        start = 0
        while len(text) - start > STRETCH:
            border = self.border.search(text, start + STRETCH)
            if not border:
                break
            yield text[start : border.start()]
            start = border.start()
        yield text[start:] if start else text

    def encode(self, text: str) -> bytes:
        """Ids of a text, each an unsigned 32-bit integer with its lowest byte first."""
        pieces = self.pieces
        return b"".join(b"".join(map(pieces.__getitem__, self.cut(part))) for part in self._stretches(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_loaded: dict[str, BytePairs] = {}


def _vocabulary(path: str) -> BytePairs:
    if path not in _loaded:
        _loaded[path] = BytePairs.load(path)
    return _loaded[path]


def encoded(text: Column, ranks_path: str) -> Column:
    """Token ids of each text, packed as unsigned 32-bit integers; null counts as empty.

    Every worker needs the ranks at this path.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks_path)
        for texts in batches:
            yield pa.array([vocabulary.encode(text.as_py() or "") for text in texts], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def decoded(ids: Column, ranks_path: str) -> Column:
    """The UTF-8 bytes of texts from what `encoded` gives; null stays null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks_path)
        for rows in batches:
            yield pa.array([row.is_valid and vocabulary.decode(row.as_py()) or row.as_py() for row in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def encoded_documents(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to.

    The ranks are looked for in the folder TOKENIZER_DIR unless a path is given.
    Each row is encoded by itself: repeated rows stay, an empty table gives none.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    texts = read_documents(spark, sf_dir).select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return texts.select("doc_id", "ids", decoded(F.col("ids"), path).alias("bytes")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )

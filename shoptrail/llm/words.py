"""Words of whole columns of texts as NumPy arrays.

`text_blocks` cuts an Arrow column into blocks of a few megabytes; `Words`
finds every word of a block and gives it a 64-bit fingerprint, without a
Python loop over words. A block always holds whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_bytes = np.arange(256)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: White space alone separates words.
BY_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
#: Everything in ASCII but letters and digits separates words.
BY_SYMBOL = (_bytes < 128) & ~np.isin(
    _bytes, [*range(48, 58), *range(65, 91), *range(97, 123)]
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all the others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, b in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), b, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of whole texts, null as empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """Words of one block: byte ranges, the text each is in, fingerprints.

    `bounds[i]:bounds[i + 1]` are the words of text i.
    """

    data: np.ndarray
    offsets: np.ndarray
    separators: np.ndarray = field(default_factory=lambda: BY_SPACE)
    lower: bool = True

    def __post_init__(self) -> None:
        inside = ~self.separators[self.data]
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        self.starts = np.flatnonzero(inside & (~before | edge[:n]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def texts(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))

    def fingerprints(self) -> np.ndarray:
        """One 64-bit value a word, equal for equal words."""
        power, inverse = _power_tables(len(self.data) + 1)
        data = LOWER[self.data] if self.lower else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of each run of `size` words, one for each start."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def word_fingerprint(word: str) -> np.uint64:
    """The fingerprint that `Words` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), np.zeros(256, bool)).fingerprints()[0]

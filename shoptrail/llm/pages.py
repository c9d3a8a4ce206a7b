"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks: the runs of text between block-level
tags. Features of a block are its ancestors' tags and class names and a few
traits of its text. The field is trained on labelled pages, and the best
labelling of each page is decoded by Viterbi.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .layouts import labelled_pages
from .tables import read_table

#: Labelled pages that the extractor is trained on.
TRAINING_PAGES = 800

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|textarea|select|iframe"
#: What stands in a tag after its name. As browsers read it, a quote has a meaning only right after "="; elsewhere it is
#: part of a name or value. One that is never closed counts as part of a value too, so that it hides no text.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
#: Comments, hidden elements and tags. Each ends with the page at the latest, and nothing is read twice in search of an end.
MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?:({HIDDEN})(?=[\s/>]){ATTRIBUTES}|(svg)(?=[\s/>]){ATTRIBUTES}(?<!/))>.*?(?:</(?:\1|\2)(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>?"
    rf"|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that stand inside a block and don't end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup svg time tt u var wbr".split()
)
#: Tags that hold nothing.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Tags that one of their own kind ends.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
GAPS = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    above: frozenset[str]
    linked: int = 0
    main: bool = False


@lru_cache(maxsize=50_000)
def _below(above: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    """Features of what stands inside a tag, given those of what the tag stands in."""
    names = [x for groups in NAMES.findall(attributes) for x in re.findall(r"[a-z]+", "".join(groups).lower())]
    return above | {f"<{tag}>", *(f".{name.removesuffix('s')}" for name in names)}


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that have text, in page order."""
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
    unclosed: Counter[str] = Counter()
    parts: list[str] = []
    at = linked = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = GAPS.sub(" ", entities.unescape("".join(parts))).strip()
        if text:
            out.append(Block(text, stack[-1][1], linked, stack[-1][2]))
        parts.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not match["closing"] if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if match["closing"]:
            # A closing tag that nothing open matches closes nothing.
            while unclosed[tag]:
                last = stack.pop()[0]
                unclosed[last] -= 1
                if last == tag:
                    break
        elif tag not in EMPTY:
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in SIBLINGS:
                unclosed[stack.pop()[0]] -= 1
            unclosed[tag] += 1
            stack.append((tag, _below(stack[-1][1], tag, match["attributes"]), "data-main" in match["attributes"]))
    parts.append(page[at:])
    close()
    return out


def text_features(block: Block) -> tuple[str, ...]:
    """Length, share of links and ending of a block's text."""
    size = len(block.text)
    return (
        f"length {min(int(math.log2(size + 1)), 9)}",
        f"links {min(3, 4 * block.linked // size)}",
        "sentence" if block.text[-1] in ".!?:\"'”»" else "no sentence",
        "mark" if "©" in block.text else "no mark",
    )


@dataclass
class ChainField:
    """Weights of a two-label field: for the label main against other, and between neighbours."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def features(self, block: Block) -> list[str]:
        return ["any", *block.above, *text_features(block)]

    def scores(self, page: list[Block]) -> list[float]:
        known: dict[frozenset[str], float] = {}
        out = []
        for block in page:
            if block.above not in known:
                known[block.above] = sum(self.weights.get(x, 0.0) for x in ("any", *block.above))
            out.append(known[block.above] + sum(self.weights.get(x, 0.0) for x in text_features(block)))
        return out

    def train(self, pages: list[list[Block]], rounds: int = 8, rate: float = 0.3, decay: float = 1e-4) -> ChainField:
        """Follow the gradient of the likelihood page by page, with steps that shrink for frequent features."""
        seen: dict[str, float] = {}
        for _ in range(rounds):
            for page in filter(None, pages):
                chances, moves = self._chances(np.array(self.scores(page)))
                truth = np.array([block.main for block in page], int)
                for block, error in zip(page, truth - chances):
                    for name in self.features(block):
                        slope = error - decay * self.weights.get(name, 0.0)
                        seen[name] = seen.get(name, 1e-8) + slope * slope
                        self.weights[name] = self.weights.get(name, 0.0) + rate * slope / math.sqrt(seen[name])
                real = np.zeros((2, 2))
                np.add.at(real, (truth[:-1], truth[1:]), 1)
                self.steps += 0.02 * (real - moves)
        return self

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each block is main, and expected moves between labels."""
        n = len(scores)
        own = np.stack([np.zeros(n), scores], 1)
        ahead, back = own.copy(), np.zeros((n, 2))
        for k in range(1, n):
            ahead[k] += np.logaddexp.reduce(ahead[k - 1][:, None] + self.steps, axis=0)
            j = n - 1 - k
            back[j] = np.logaddexp.reduce(self.steps + own[j + 1] + back[j + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        moves = np.exp(ahead[:-1, :, None] + self.steps + (own + back)[1:, None, :] - total).sum(0)
        return np.exp(ahead[:, 1] + back[:, 1] - total), moves

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (stay, enter), (leave, go_on) = self.steps.tolist()
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for k, score in enumerate(self.scores(page)):
            if k:
                came.append((main + leave > other + stay, main + go_on > other + enter))
                other, main = max(other + stay, main + leave), max(other + enter, main + go_on)
            main += score
        label = main > other
        labels = [label]
        for from_other, from_main in reversed(came):
            label = from_main if label else from_other
            labels.append(label)
        return labels[::-1][: len(page)]

    def main_text(self, page: str | None) -> str:
        """The main blocks of a page, one a line; empty for a null page."""
        its = blocks(page or "")
        return "\n".join(block.text for block, main in zip(its, self.decode(its)) if main)


def trained_field(pages: list[str] | None = None) -> ChainField:
    """A field trained on pages whose main blocks have the attribute data-main."""
    return ChainField().train([blocks(page) for page in pages or labelled_pages(TRAINING_PAGES)])


def main_text(html: Column, model: ChainField) -> Column:
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([model.main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text(F.col("html"), trained_field()).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

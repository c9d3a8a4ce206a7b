"""Byte-pair encoding against plain merging and against the public library."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import bytepairs

#: Merges whose longest match is often the wrong start, made up for the test.
MERGES = ["ab", "bc", "cd", "abc", "bcd", "aa", "aab", "ca", "abca", " a", " ab", "dd", "dda"]


@pytest.fixture(scope="module")
def tiny():
    ranks = {bytes([b]): b for b in range(256)} | {m.encode(): 256 + k for k, m in enumerate(MERGES)}
    return bytepairs.BytePairs(ranks)


@pytest.fixture(scope="module")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer folder")
    return os.path.join(folder, bytepairs.RANKS_FILE)


def test_backtracking_equals_plain_merging(tiny):
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 14)))
        assert tiny.split(text) == ([text] if text in tiny.by_text else tiny.merged(text))


def test_long_texts_are_cut_only_between_pieces(tiny, monkeypatch):
    text = " ".join("ab  cd\n abca 12 's".split(" ") * 50)
    whole = tiny.encode(text)
    monkeypatch.setattr(bytepairs, "STRETCH", 7)
    assert tiny.encode(text) == whole and tiny.decode(whole) == text.encode()


def test_ids_equal_the_library(ranks_path):
    import tiktoken

    own = bytepairs.BytePairs.load(ranks_path)
    library = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(5)
    letters = ["abcdeilnorst", "aáeé漢字かなабв", "  \n\t'sx", "\U0001f600é€0123"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 80))) for _ in range(3000)]
    for text in [*texts, "ha" * 50_000, " " * 3000, "<|endoftext|>"]:
        assert list(memoryview(own.encode(text)).cast("I")) == library.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark, ranks_path):
    texts = [None, "", "x", "x", "naïve \U0001f600", "word " * 5000]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "ids int, text string")
    ids = bytepairs.encoded(F.col("text"), ranks_path)
    found = rows.select("ids", ids.alias("packed")).select("ids", bytepairs.decoded(F.col("packed"), ranks_path).alias("back"))
    assert {r.ids: bytes(r.back) for r in found.collect()} == {k: (t or "").encode() for k, t in enumerate(texts)}


def test_document_digests(spark, ranks_path, tmp_path):
    rows = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    own = bytepairs.BytePairs.load(ranks_path)
    found = {r.doc_id: tuple(r)[1:] for r in bytepairs.encoded_documents(spark, str(tmp_path), ranks_path).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert found == {1: (2, digest(own.encode("one two")), digest(b"one two")), 2: (0, digest(b""), digest(b""))}


def test_bytes_without_a_rank_are_refused():
    with pytest.raises(ValueError):
        bytepairs.BytePairs({b"a": 0})

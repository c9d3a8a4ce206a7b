"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import itertools
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import variants


def apart(a, b):
    """Whether two words differ by one letter, by trying every change."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(words, times=10):
    near = {w: [o for o in words if apart(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    forms = {w: o if o and words[o] >= times * words[w] else None for w, o in best.items()}
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, words[word], len(near[word]), form and words[form]))
    return rows


def crowd(seed, size, letters="abcdmy"):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(2, 5))): rng.choice([2, 3, 20, 30, 300, 4000]) for _ in range(size)}


@pytest.mark.parametrize("part_words", [variants.PART_WORDS, 3])
def test_variants_equal_all_pairs(spark, part_words):
    words = crowd(1, 400) | {"überall": 50, "uberall": 5, "überal": 2, "überall÷": 5}
    found = variants.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"), part_words=part_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert found.count() == len(words) and {tuple(r) for r in found.collect()} == all_pairs(words)


def test_words_one_letter_apart():
    words = ["", "a", "b", "ab", "ba", "aab", "aba", "abab", "baba", "abcab"]
    for a, b in itertools.product(words, words):
        assert variants.one_letter_apart(a, b) == apart(a, b)


def test_long_chains_of_forms_end_at_their_root(spark):
    chain = spark.createDataFrame([(f"w{k:02}", f"w{k + 1:02}") for k in range(17)], "word string, form string")
    assert {tuple(r) for r in variants.last_forms(chain).collect()} == {(f"w{k:02}", "w17") for k in range(17)}


def test_uses_equal_a_plain_count(spark):
    texts = [None, "", "Überall ÜBERALL überall, naïveté!", "Category category's CATEGORY_category\ncategory", "word " * 50 + "category"]
    texts += ["category überall naïveté"] * 60
    counts = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{k}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(variants.word_uses(docs).collect()) == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "one two")], "doc_id long, text string")
    assert variants.spelling_variants(variants.word_uses(docs)).count() == 0


def test_a_run_keeps_its_letters_without_a_slip(spark):
    row = spark.range(1).select(variants.with_slips(F.lit("category"), F.col("id"), rate=1).alias("slipped")).first()
    at = zlib.crc32(b"0:category") % 8
    assert row.slipped == "category"[:at] + "category"[at + 1 :]

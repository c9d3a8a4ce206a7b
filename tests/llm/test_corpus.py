"""Corpus operators on small rows made up for the tests, odd ones among them."""

import itertools
import os
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import decontamination, fixity, licenses, mixing, neardup, pages, passages, quality, sharding
from shoptrail.llm.layouts import labelled_pages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 997}" for k in range(n))


TEXTS = [None, "", " \n\t", "one", "one", prose(1, 60), prose(1, 60) + " tail", prose(2, 400), prose(2, 398), prose(3, 3000),
         "a b " * 40, prose(4, 70), prose(5, 30) + " " + prose(4, 70), "A B é", prose(1, 60).upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", (None, "s1", "s2")[k % 3], 0) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs):
    sets, parent = {}, {k: k for k in range(len(TEXTS))}
    for k, text in enumerate(TEXTS):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[k] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert {k: r.component_id for k, r in found.items()} == parent
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(x) for k, x in sets.items()}


def test_long_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LONG_LIST", 1)
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 3)
    base = prose(6, 80).split()
    chain = [" ".join([*(f"x{j}" for j in range(4 * k)), *base[4 * k:]]) for k in range(9)]
    rows = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.component_id for r in neardup.near_duplicates(rows).collect()} == {0}


def test_unrelated_texts_of_common_words_do_not_meet(spark, monkeypatch):
    compared, compare = [], neardup.compare_blocks
    monkeypatch.setattr(neardup, "compare_blocks", lambda rows, size: compared.append(rows.count()) or compare(rows, size))
    order = random.Random(3)
    texts = [" ".join(order.choices("abcdefghijkl", k=12)) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert neardup.near_duplicates(rows).count() == 1500
    assert compared == [0]


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5000)
    old, new = (sharding.shard_of(F.col("id"), sharding.uniform_tree(n)) for n in (24, 25))
    moved = keys.select(old.alias("old"), new.alias("new")).where("old <> new").groupBy("new").count().collect()
    assert [r.new for r in moved] == [24] and 100 < moved[0]["count"] < 320


def test_slots_have_no_gaps(docs):
    rows = sharding.number_slots(sharding.shard_documents(docs.union(docs), 3), "shard", "doc_id", buckets=4).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_full_sources_leave_their_share_to_others(spark):
    rows = spark.createDataFrame([("a", 10, 5.0), ("b", 1000, 2.0), ("c", 500, 1.0), (None, 0, 5.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.water_fill(rows, 3).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 1480 * 2 / 3, "c": 1480 / 3, None: 0.0})


def test_repeated_words_equal_a_plain_count(spark):
    texts = [prose(1, 30) + " " + prose(1, 30), "x " * 20, prose(2, 9), "a b c d e f g h", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    found = dict(rows.select("id", quality.text_measures(F.col("text"))["n_repeat_words"]).collect())
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        assert found[k] == len({i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)})


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(8, 40).split()
    turned = " ".join(["start", *item[20:], "middle", *item[:20], "end"])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    rows = spark.createDataFrame([(1, turned), (2, prose(9, 90)), (3, None), (4, " ".join(item[:12]))], "doc_id long, text string")
    leaks = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert leaks == {1: [(1, 1.0, 2)], 2: [], 3: [], 4: []}


def test_copied_passages_are_found_after_insertions(spark):
    passage = prose(4, 60)
    rows = [(1, prose(1, 50) + " " + passage), (2, "new words " + prose(2, 33) + " " + passage + " " + prose(3, 40)), (3, prose(5, 200)), (4, None)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.n_repeated > 0) for r in found} == {(1, 1, False), (2, 1, True)}


def test_passages_stay_whole_in_repeated_rows(spark):
    passage = prose(4, 61)
    rows = [(1, passage), (1, passage), (2, passage), (None, passage), (None, passage), (None, "other " + passage)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None", "None", "None"]
    assert [r.n_words for r in found if r.first_word == 0] == [61] * 5
    assert all(r.n_words > 50 and r.n_repeated == (0 if r.doc_id == 1 else r.n_words) for r in found)


def test_audit_locates_each_damaged_record(spark):
    rows = [(f, 5000 * k, bytes([k % 251]) * 20) for f in range(2) for k in range(300)]
    damaged = [r for r in rows if r[:2] != (0, 50000)]
    damaged[7] = (*damaged[7][:2], b"other")
    schema = "file long, offset long, record binary"
    faults = fixity.audit(spark.createDataFrame(rows, schema), spark.createDataFrame([*damaged, (1, 3, None)], schema)).collect()
    assert {tuple(r) for r in faults} == {(0, 50000, "missing"), (0, 35000, "corrupt"), (1, 3, "extra")}


def test_page_blocks_are_labelled_on_unseen_pages():
    field = pages.trained_field(labelled_pages(300))
    unseen = [pages.blocks(page) for page in labelled_pages(100, seed=5)]
    pairs = [(b.main, label) for page in unseen for b, label in zip(page, field.decode(page))]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.98
    assert field.main_text(None) == ""


def test_licences_named_across_lines_and_by_notice(spark):
    rows = [(1, "x GNU General\nPublic License y"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "a license for the apache people")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "license.*").collect()
    assert {r.doc_id: (r.n_base, r.first_word, r.labels) for r in found} == {
        1: (1, 1, "gpl"), 2: (1, 2, "cc-by,cc-by-nc"), 3: (0, None, ""), 4: (0, None, ""),
    }


def test_wrapped_notices_are_found(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
               "documentation files (the \"Software\"), to deal\nin the Software without restriction.",
        "bsd": " * Redistribution and use in source and binary forms, with or without\r\n * modification, are permitted provided "
               "that the following conditions\r\n * are met:\r\n",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
               "granted, provided that the above\ncopyright notice appears in all copies.",
        "": "Mozilla\n \t\npublic license",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(notices.items()), "doc_id string, text string"))
    assert {r.doc_id: r.labels for r in found.select("doc_id", "license.labels").collect()} == {k: k for k in notices}


def test_token_counts_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer folder")
    import sentencepiece

    from shoptrail.llm import tokens

    path = os.path.join(folder, tokens.MODEL_FILE)
    vocabulary, library = tokens.Vocabulary.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in [*filter(None, TEXTS), "  two  spaces ", "<s>café\n漢字\U0001f600</s>"]:
        text = text[:400]
        assert vocabulary.prefix_counts(text).tolist() == [len(library.encode(text[:k])) for k in range(len(text) + 1)]


def test_long_words_take_little_memory():
    from shoptrail.llm import tokens

    vocabulary = tokens.Vocabulary({"ha": 1.0, "haha": 2.0})
    tracemalloc.start()
    try:
        assert tokens.text_total(vocabulary, "x " + "ha" * 5000) == 3 + 1 + 3 + 2500
        assert vocabulary.prefix_counts("ha" * 5000)[[1, 2, 4, 6, -1]].tolist() == [4, 4, 4, 5, 3 + 2500]
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert neardup.near_duplicates(nothing).count() == 0
    assert mixing.mixed_documents(nothing).count() == 0
    assert quality.good_documents(nothing).count() == 0
    assert decontamination.clean_documents(nothing, benchmark).count() == 0
    assert passages.repeated_passages(nothing).count() == 0
    assert licenses.scan_licenses(nothing).count() == 0

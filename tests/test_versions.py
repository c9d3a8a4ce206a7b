"""Versioned folders and what is built on them: record store, publishing, collection."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.ranges import merged_ranges, offset_ranges
from shoptrail.plans import common, jobs, reports
from shoptrail.schema import RECORD_SCHEMA
from shoptrail.sinks.collection import VersionedCollection
from shoptrail.sinks.records import RecordStore
from shoptrail.sources.files import file_index
from tests.helpers import spark_rows

START = dt.datetime(2024, 1, 1)


def records(spark, keys):
    """Records made up for the test."""
    return spark.createDataFrame([(t, p, o, START, f"{t}{p}{o}".encode()) for t, p, o in keys], RECORD_SCHEMA)


def as_ranges(keys):
    out = []
    for topic, partition, offset in sorted(set(keys)):
        if out and out[-1][:2] == [topic, partition] and out[-1][3] == offset - 1:
            out[-1][3] = offset
        else:
            out.append([topic, partition, offset, offset])
    return {tuple(r) for r in out}


def test_each_record_is_taken_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shoptrail.operators.ranges.BLOCK_OFFSETS", 4)
    rng, store, brought = random.Random(2), RecordStore(spark, str(tmp_path / "store")), {}
    for load in range(1, 5):
        keys = [(rng.choice("ab"), rng.randint(0, 1), rng.randint(0, 40)) for _ in range(50)]
        store.load(records(spark, keys))
        for key in keys:
            brought.setdefault(key, load)
    found = store.read().collect()
    assert len(found) == len(brought) and {(r.topic, r.partition, r.offset): r.version for r in found} == brought
    assert {tuple(r) for r in store.taken().collect()} == as_ranges(brought)
    assert dict(store.totals().collect()) == {t: sum(k[0] == t for k in brought) for t in "ab"}


def test_ranges_of_nothing_and_of_gapless_offsets(spark):
    assert offset_ranges(records(spark, [])).count() == 0
    whole = offset_ranges(records(spark, [("a", 0, 1)]).select("topic", "partition", F.explode(F.expr("sequence(0L, 200000L)")).alias("offset")))
    assert [tuple(r) for r in whole.collect()] == [("a", 0, 0, 200_000)]
    nested = spark.createDataFrame([("a", 0, 0, 9), ("a", 0, 2, 3), ("a", 0, 10, 12), ("a", 0, 14, 14)], whole.schema)
    assert {tuple(r) for r in merged_ranges(nested).collect()} == {("a", 0, 0, 12), ("a", 0, 14, 14)}


def test_compaction_changes_no_document(spark, tmp_path):
    schema = spark.createDataFrame([], "window_start int, action_type string, n int").schema
    docs = VersionedCollection(spark, str(tmp_path / "docs"), schema)
    docs.upsert(spark.createDataFrame([(1, "a", 1), (1, None, 1), (2, "a", 1)], schema).repartition(3))
    docs.upsert(spark.createDataFrame([(1, None, 2), (3, "a", 2)], schema).repartition(2))
    before = sorted(docs.read().collect(), key=str)
    assert docs.compact() == 3 and sorted(docs.read().collect(), key=str) == before
    assert len(before) == 4 and docs.read(1).count() == 3
    assert len(docs.read().inputFiles()) == 1 and len(docs.read(2).inputFiles()) > 1
    docs.upsert(spark.createDataFrame([(1, "a", 4)], schema))
    assert {r.n for r in docs.read().filter("window_start = 1").collect()} == {4, 2} and docs.read(3).count() == 4


def test_compaction_job_versions(spark, small):
    found = jobs.collection_compaction_job(spark, small)
    recount = spark_rows(jobs.batch_window_documents_job(spark, small))
    parts = [spark_rows(found.filter(F.col("version") == v).drop("version")) for v in (1, 2, 3)]
    assert parts == [spark_rows(reports.late_events(spark, small)), recount, recount]


def test_a_resumed_reader_opens_only_files_with_unread_records(spark, tmp_path):
    table, folder = str(tmp_path / "records"), str(tmp_path / "reader")
    read, opened = set(), []
    for part in ([("a", 0, 0), ("a", 0, 1)], [("a", 0, 2), ("b", 0, 0)], [("b", 0, 1)]):
        records(spark, part).coalesce(1).write.mode("append").parquet(table)
        stored = spark.read.parquet(table)
        new = jobs.read_new_records(spark, stored, folder, "g", index=file_index(spark, stored, str(tmp_path / "files")))
        read |= {tuple(r)[:3] for r in new.collect()}
        assert {tuple(r)[:3] for r in new.collect()} == set(part)
    start = spark.createDataFrame([("a", 0, 3), ("b", 0, 1)], "topic string, partition int, start_offset long")
    from shoptrail.sources.files import in_unread_files

    index = file_index(spark, stored, str(tmp_path / "files"))
    opened = in_unread_files(stored, index, start).select("_metadata.file_path").distinct().count()
    assert opened == 1 and index.count() == 4


def test_clock_samples_reach_the_whole_total(spark, small):
    samples = jobs.clock_sampled_topic_totals(spark, small, interval="1 second").collect()
    last = max(r.batch_id for r in samples)
    totals = dict(common.distinct_shopping(spark, small).groupBy("topic").count().collect())
    assert {r.topic: r.total for r in samples if r.batch_id == last} == totals

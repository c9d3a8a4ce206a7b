"""Jobs that go on where an earlier run stopped, and topics that are read back."""

import datetime as dt

from pyspark.sql import functions as F

from shoptrail.plans import common, jobs
from shoptrail.sources.topics import on_topics
from tests.helpers import spark_rows

CUT = dt.datetime(2024, 1, 15, 12, 0, 30)


def test_published_events_are_counted_like_the_source(spark, small):
    assert spark_rows(jobs.publish_subscribe_job(spark, small)) == spark_rows(jobs.action_window_job(spark, small))


def test_reader_goes_on_from_its_own_commits(spark, small, tmp_path):
    first = jobs.event_reader_job(spark, small, folder=str(tmp_path / "reader"))
    assert first.count() > 0
    assert jobs.event_reader_job(spark, small, folder=str(tmp_path / "reader")).count() == 0


def test_second_run_reads_what_the_first_has_not_committed(spark, small, tmp_path):
    records = common.shopping_records(spark, small)
    early = records.filter(F.col("timestamp") < F.lit(CUT))
    runs = [
        {tuple(r)[:3] for r in jobs.read_new_records(spark, rows, str(tmp_path / "reader"), "g").collect()}
        for rows in (early, records, records)
    ]
    keys = [tuple(r) for r in records.select("topic", "partition", "offset").distinct().collect()]
    seen = {tuple(r) for r in early.select("topic", "partition", "offset").collect()}
    ends = {}
    for topic, partition, offset in seen:
        ends[topic, partition] = max(offset, ends.get((topic, partition), -1))
    assert runs == [seen, {k for k in keys if k[2] > ends.get(k[:2], -1)}, set()]


def test_window_job_takes_topics_start_and_checkpoint(spark, small, tmp_path):
    where = {"checkpoint": str(tmp_path / "ck"), "collection": str(tmp_path / "docs"), "topics": ["cart_viewed"]}
    first = spark_rows(jobs.action_window_job(spark, small, start="2024-01-10 00:00:00", **where))
    assert first == spark_rows(jobs.action_window_job(spark, small, start="2024-01-10 00:00:00", **where))
    records = on_topics(common.records(spark, small), ["cart_viewed"])
    late = records.filter(F.col("timestamp") >= F.lit(dt.datetime(2024, 1, 10))).select("partition", "offset").distinct().count()
    assert late * 0.9 < sum(row[3] for row in first) <= late


def test_commits_merge_into_an_existing_table(spark, small, tmp_path):
    merged = jobs.current_offsets_job(spark, small)
    ahead = merged.withColumn("commit_time", F.col("commit_time") + F.expr("INTERVAL 1 DAY")).limit(1)
    extra = ahead.withColumn("topic", F.lit("other_topic"))
    ahead.unionByName(extra).write.parquet(str(tmp_path / "current"))
    again = jobs.current_offsets_job(spark, small, str(tmp_path / "current"))
    assert again.count() == merged.count() + 1
    assert again.exceptAll(merged).count() == 2

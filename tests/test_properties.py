"""Properties: encoding then parsing returns the event; window counts sum to
the records with a time; the stream's closed windows equal the batch count
cut at the final watermark. Generated text is made up for the test."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions.payload import encode_event_bytes, parse_payload
from shoptrail.plans import common, jobs, reports

texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1))
events = st.tuples(times, texts, texts, texts, texts)


@settings(max_examples=5, deadline=None)
@given(st.lists(events, min_size=1, max_size=40))
def test_encode_parse_round_trip(spark, batch):
    df = spark.createDataFrame(batch, "shopping_timestamp timestamp, action_type string, target string, value string, url string")
    back = df.select(parse_payload(encode_event_bytes()).alias("e")).select("e.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_window_counts_sum_to_timed_records(spark, odd):
    base = odd
    total = reports.action_window_counts(spark, base).agg(F.sum("event_count")).first()[0]
    timed = common.events(spark, base).filter(F.col("shopping_timestamp").isNotNull()).count()
    assert total == timed


def test_stream_closed_windows_equal_batch_cut_at_watermark(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    batch = reports.action_window_counts(spark, base)
    wm = common.events(spark, base).agg(
        (F.max(F.date_trunc("millisecond", "shopping_timestamp")) - F.expr("INTERVAL 1 MINUTE")).alias("w")
    ).first().w
    expected = sorted(map(tuple, batch.filter(F.col("window_end") <= F.lit(wm)).collect()), key=repr)
    streamed = sorted(map(tuple, jobs.action_window_job(spark, base).collect()), key=repr)
    assert streamed == expected and len(expected) > 0


def test_kafka_starting_offsets_resume_a_group(spark):
    import json

    from shoptrail.sources.topics import kafka_starting_offsets

    current = spark.createDataFrame([("a", 0, 5), ("b", 1, 0)], "topic string, partition int, committed_offset bigint")
    parts = spark.createDataFrame([("a", 0), ("a", 1), ("b", 1), ("a", 0)], "topic string, partition int")
    assert json.loads(kafka_starting_offsets(current, parts)) == {"a": {"0": 5, "1": -2}, "b": {"1": 0}}

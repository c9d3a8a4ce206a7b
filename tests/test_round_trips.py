"""Exact round trips and brute-force checks of the record-level reports."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoptrail.plans import reports


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_flatten_round_trip_equals_parsed_events(spark, odd):
    base = odd
    timed = reports.parsed_events(spark, base)
    assert _rows(reports.flattened_round_trip(spark, base)) == _rows(timed)


def test_encoded_payloads_are_canonical(spark, odd):
    base = odd
    for r in reports.encoded_events(spark, base).limit(200).collect():
        doc = json.loads(r.payload)
        assert list(doc) == ["shopping_timestamp", "action_type", "target", "value", "url"]
        t = doc["shopping_timestamp"]
        assert t is None or (len(t) == 27 and t.endswith("Z"))


def test_decoded_payloads_match_python_decoding(spark, odd):
    base = odd
    table = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    want = {(r["topic"], r["partition"], r["offset"]): (None if r["value"] is None else r["value"].decode("utf-8", "replace"))
            for r in table}
    for r in reports.decoded_payloads(spark, base).collect():
        assert r.text == want[(r.topic, r.partition, r.offset)]


def test_event_windows_are_whole_minutes(spark, odd):
    base = odd
    df = reports.event_windows(spark, base)
    bad = df.filter(
        (F.col("window_start") != F.date_trunc("minute", "shopping_timestamp"))
        | (F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))
    )
    assert bad.count() == 0 and df.count() == reports.parsed_events(spark, base).filter("shopping_timestamp IS NOT NULL").count()


def test_lookup_of_optional_key(spark, odd):
    base = odd
    got = reports.looked_up_fields(spark, base)
    table = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    with_client = set()
    for r in table:
        try:
            doc = json.loads(r["value"].decode("utf-8", "replace")) if r["value"] else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and doc.get("client") is not None:
            with_client.add((r["topic"], r["partition"], r["offset"]))
    found = {(r.topic, r.partition, r.offset) for r in got.filter(F.col("client").isNotNull()).collect()}
    assert found == with_client and len(found) > 0

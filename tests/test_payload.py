"""Payload parsing, validation and rendering on built edge-case rows.

The payloads below are made up for the test; several are deliberately
malformed.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.payload import encode_event_json, parse_payload, payload_status, time_form
from shoptrail.operators.events import format_records, parse_records

T0 = dt.datetime(2024, 1, 1, 0, 0, 7)
OK = b'"action_type": "click"'

# (payload, parsed time, parsed action, status, time form)
CASES = [
    (b'{"shopping_timestamp": "2024-01-01T00:00:07.179575Z", ' + OK + b"}", T0.replace(microsecond=179575), "click", "ok", "iso_z_fraction"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}", T0, "click", "ok", "iso_z"),
    (b'{"shopping_timestamp": "2024-01-01T02:00:07+02:00", ' + OK + b"}", T0, "click", "ok", "iso_offset"),
    (b'{"shopping_timestamp": "2024-01-01 00:00:07", ' + OK + b"}", T0, "click", "ok", "space_no_zone"),
    (b'{"shopping_timestamp": 1704067207, ' + OK + b"}", T0, "click", "ok", "number"),
    (b'{"shopping_timestamp": "soon", ' + OK + b"}", None, "click", "bad_time", "other_text"),
    (b"{" + OK + b"}", None, "click", "missing_time", "missing"),
    (b'{"shopping_timestamp": null, ' + OK + b"}", None, "click", "missing_time", "null"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z"}', T0, None, "missing_action", "iso_z"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", "Action_Type": "click"}', T0, None, "missing_action", "iso_z"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", "action_type": "cli', None, None, "not_json_object", "no_object"),
    (b"Hello World!", None, None, "not_json_object", "no_object"),
    (b'[{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}]", None, None, "not_json_object", "no_object"),
    (b"", None, None, "empty_payload", "no_object"),
    (None, None, None, "null_payload", "no_object"),
    (b"{}", None, None, "missing_time", "missing"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b', "value": "a\xffb"}', T0, "click", "invalid_utf8", "iso_z"),
    (b"{'shopping_timestamp': '2024-01-01T00:00:07Z', 'action_type': 'click'}", T0, "click", "ok", "iso_z"),
    (b'  {"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}  \n", T0, "click", "ok", "iso_z"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"} trailing", None, None, "not_json_object", "no_object"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}{" + OK + b"}", None, None, "not_json_object", "no_object"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}, {" + OK + b"}", None, None, "not_json_object", "no_object"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}}", None, None, "not_json_object", "no_object"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07Z", ' + OK + b"}]", None, None, "not_json_object", "no_object"),
    (b"null", None, None, "not_json_object", "no_object"),
    (b"   ", None, None, "not_json_object", "no_object"),
    (b"17", None, None, "not_json_object", "no_object"),
    (b'{"shopping_timestamp": "2024", ' + OK + b"}", None, "click", "bad_time", "other_text"),
    (b'{"shopping_timestamp": "2024-01-01", ' + OK + b"}", None, "click", "bad_time", "other_text"),
    (b'{"shopping_timestamp": "2024-02-30T00:00:07Z", ' + OK + b"}", None, "click", "bad_time", "iso_z"),
    (b'{"shopping_timestamp": "2024-01-01T00:00:07.1234567Z", ' + OK + b"}", None, "click", "bad_time", "other_text"),
    (b'{"shopping_timestamp": "1704067207", ' + OK + b"}", None, "click", "bad_time", "other_text"),
    (b'{"shopping_timestamp": "NaN", ' + OK + b"}", None, "click", "bad_time", "other_text"),
    (b'{"shopping_timestamp": 1704067207.5, ' + OK + b"}", None, "click", "bad_time", "number"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(
        [("page_loaded", 0, i, T0, v) for i, (v, *_) in enumerate(CASES)],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    out = df.select(
        "offset",
        parse_payload("value").alias("e"),
        payload_status("value").alias("status"),
        time_form("value").alias("form"),
    ).orderBy("offset")
    return out.collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_case(parsed, i):
    _, time, action, status, form = CASES[i]
    row = parsed[i]
    event = row.e.asDict() if row.e is not None else {}
    assert event.get("shopping_timestamp") == time
    assert event.get("action_type") == action
    assert row.status == status
    assert row.form == form


def test_non_string_fields_become_compact_json(spark):
    df = spark.createDataFrame(
        [("t", 0, 0, T0, b'{"value": 12.5, "target": {"a": 1, "b": [1, 2]}, "url": true, "extra": 1}')],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    r = parse_records(df).first()
    assert (r.value, r.target, r.url) == ("12.5", '{"a":1,"b":[1,2]}', "true")
    assert r.action_type is None


def test_invalid_byte_becomes_replacement_character(spark):
    df = spark.createDataFrame(
        [("t", 0, 0, T0, b'{"value": "a\xffb"}')],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert parse_records(df).first().value == "a�b"


def test_encode_then_parse_round_trip(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 7), "search", "nav-input", 'desk "lamp" \\ tab\t café 漢 \U0001f600', None),
        (dt.datetime(2024, 1, 1, 0, 0, 7, 5), None, None, None, "https://shop.example/s?k=a+b"),
    ]
    df = spark.createDataFrame(rows, "shopping_timestamp timestamp, action_type string, target string, value string, url string")
    enc = df.select(encode_event_json().alias("payload"))
    texts = [r.payload for r in enc.collect()]
    assert texts[1].startswith('{"shopping_timestamp":"2024-01-01T00:00:07.000005Z","action_type":null')
    assert '"2024-01-01T00:00:07.000000Z"' in texts[0]
    back = enc.select(parse_payload(F.col("payload").cast("binary")).alias("e")).select("e.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_format_records_block(spark):
    df = spark.createDataFrame(
        [
            ("cart_viewed", 1, 5, T0, b'{"shopping_timestamp": "2024-01-01T00:00:07Z", "action_type": "click", "value": 3}'),
            ("cart_viewed", 1, 6, T0, b"not json"),
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    texts = {r.offset: r.text for r in format_records(df).collect()}
    assert texts[5] == (
        "--- Event from topic: cart_viewed ---\n"
        "Shopping_Timestamp    : 2024-01-01T00:00:07Z\n"
        "Action_Type  : click\n"
        "Target       : None\n"
        "Value        : 3\n"
        "URL          : None"
    )
    assert texts[6].count("None") == 5


def test_decode_and_schemaless_lookup(spark):
    from shoptrail.operators.events import decode_records, extract_fields

    df = spark.createDataFrame(
        [("t", 0, 0, T0, b'{"a": "x", "b": {"c": 1}}'), ("t", 0, 1, T0, b"\xff plain")],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert sorted(r.value for r in decode_records(df).collect()) == ['{"a": "x", "b": {"c": 1}}', "� plain"]
    got = {r.offset: (r.topic, r.a, r.b, r.missing) for r in extract_fields(df, ["a", "b", "missing"]).collect()}
    assert got == {0: ("t", "x", '{"c":1}', None), 1: ("t", None, None, None)}


def test_quarantine_routes_records_by_reason(spark, small, tmp_path):
    from shoptrail.plans.jobs import clean_records, quarantine_job, quarantined

    folder = str(tmp_path / "q")
    statuses = quarantine_job(spark, small, folder)
    bad = quarantined(spark, folder)
    good = clean_records(spark, folder)
    assert bad.count() + good.count() == statuses.count()
    assert bad.filter("status = 'ok'").count() == 0 and "status" not in good.columns
    assert bad.count() == statuses.filter("status != 'ok'").count() > 0


def test_stamping_without_a_time_column_uses_one_stamp_per_batch(spark):
    from shoptrail.operators.events import stamp_events

    actions = spark.createDataFrame(
        [("click", "t", "v", "u"), ("search", None, None, None)], "action_type string, target string, value string, url string"
    )
    stamped = stamp_events(actions).collect()
    assert stamped[0].shopping_timestamp == stamped[1].shopping_timestamp is not None
    assert [r.action_type for r in stamped] == ["click", "search"]
    timed = stamp_events(actions.withColumn("at", F.lit(T0)), "at").collect()
    assert {r.shopping_timestamp for r in timed} == {T0} and "at" not in timed[0].asDict()

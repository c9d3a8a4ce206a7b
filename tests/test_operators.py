"""Operators on small built rows, including odd ones (holes, resets, ties,
nulls, repeats). The rows are made up for the test."""

import datetime as dt
import json


from shoptrail.operators import metrics, offsets, search, traffic
from shoptrail.operators.events import distinct_records

T0 = dt.datetime(2024, 1, 1)
REC = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def sec(s):
    return T0 + dt.timedelta(seconds=s)


def test_offset_gaps_find_every_hole(spark):
    offs = [0, 1, 4, 5, 9, 11, 11]
    rows = [("a", 0, o, T0, b"x") for o in offs] + [("a", 1, 7, T0, b"x"), ("b", 0, 3, T0, None), ("b", 0, 5, T0, None)]
    got = sorted(map(tuple, offsets.offset_gaps(spark.createDataFrame(rows, REC)).collect()))
    assert got == [("a", 0, 2, 3, 2), ("a", 0, 6, 8, 3), ("a", 0, 10, 10, 1), ("b", 0, 4, 4, 1)]


def test_retry_duplicates_nearest_lower_offset_within_window(spark):
    rows = [
        ("a", 0, 0, sec(0), b"p"),
        ("a", 0, 1, sec(3), b"p"),
        ("a", 0, 2, sec(12), b"p"),
        ("a", 0, 3, sec(30), b"p"),
        ("a", 0, 4, sec(31), b"q"),
        ("a", 1, 0, sec(31), b"p"),
        ("a", 0, 5, sec(32), b""),
        ("a", 0, 6, sec(33), b""),
        ("b", 0, 0, sec(0), b"p"),
        ("a", 0, 1, sec(3), b"p"),
    ]
    got = sorted(map(tuple, offsets.retry_duplicates(distinct_records(spark.createDataFrame(rows, REC))).collect()))
    assert got == [("a", 0, 1, 0), ("a", 0, 2, 1)]


def test_echo_messages_pick_latest_source(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, action_type string, target string, value string, url string"
    f = ("add_to_cart", "btn", "Added X", "https://shop.example/x")
    rows = [
        ("added_to_cart", 0, 10, sec(0.2), *f),
        ("added_to_cart", 1, 3, sec(0.5), *f),
        ("added_to_cart", 1, 4, sec(1.5), *f),
        ("product_availability", 2, 7, sec(1.0), *f),
        ("product_availability", 2, 8, sec(5.0), *f),
        ("product_availability", 2, 9, sec(1.0), "Add_to_cart", *f[1:]),
        ("page_loaded", 0, 1, sec(0), "click", "v", "c", None),
        ("product_variant_selected", 0, 1, sec(0.1), "click", "v", "c", None),
    ]
    got = sorted(map(tuple, offsets.echo_messages(spark.createDataFrame(rows, schema)).collect()))
    assert got == [("product_availability", 2, 7, "added_to_cart", 1, 3)]


COMMITS = "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp, metadata string"


def test_latest_commits_and_regressions(spark):
    rows = [
        ("g", "t", 0, 5, sec(0), None),
        ("g", "t", 0, 9, sec(10), "b"),
        ("g", "t", 0, 9, sec(10), "a"),
        ("g", "t", 0, 9, sec(10), None),
        ("g", "t", 0, 2, sec(5), None),
        ("g", "t", 0, 2, sec(5), None),
        ("g", "t", 1, 0, sec(1), None),
        ("h", "t", 0, 3, sec(1), None),
        ("h", "t", 0, 3, sec(2), None),
    ]
    commits = spark.createDataFrame(rows, COMMITS)
    latest = sorted(map(tuple, offsets.latest_offset_commits(commits).collect()))
    assert latest == [("g", "t", 0, 9, sec(10), "a"), ("g", "t", 1, 0, sec(1), None), ("h", "t", 0, 3, sec(2), None)]
    back = sorted(map(tuple, offsets.commit_regressions(commits.distinct()).collect()))
    assert back == [("g", "t", 0, sec(5), 2, 5)]
    merged = offsets.merge_offset_commits(offsets.latest_offset_commits(commits.limit(3)), commits)
    assert sorted(map(tuple, merged.collect())) == latest
    records = spark.createDataFrame([("t", 0, o, T0, b"x") for o in range(12)], REC)
    lag = {(r.group_id, r.partition): r.lag for r in offsets.consumer_lag(offsets.latest_offset_commits(commits), records).collect()}
    assert lag == {("g", 0): 3, ("g", 1): 0, ("h", 0): 9}


SAMPLES = "metric string, job string, instance string, topic string, sample_time timestamp, value double"


def test_counter_increase_across_restart_and_stale_markers(spark):
    nan = float("nan")
    rows = [
        ("shopping_events_total", "j", "i", "a", sec(0), 10.0),
        ("shopping_events_total", "j", "i", "a", sec(15), 14.0),
        ("shopping_events_total", "j", "i", "a", sec(15), 14.0),
        ("shopping_events_total", "j", "i", "a", sec(30), nan),
        ("shopping_events_total", "j", "i", "a", sec(3600), 3.0),
        ("shopping_events_total", "j", "i", "a", sec(3615), 5.0),
        ("up", "j", "i", None, sec(0), 1.0),
        ("up", "j", "i", None, sec(15), 0.0),
        ("up", "j", "i", None, sec(30), 0.0),
        ("up", "j", "i", None, sec(45), 1.0),
        ("up", "j", "i", None, sec(60), 0.0),
    ]
    samples = spark.createDataFrame(rows, SAMPLES)
    clean = metrics.clean_samples(samples)
    assert clean.count() == 9
    inc = sorted(map(tuple, metrics.counter_increase(clean).collect()))
    assert inc == [("i", "a", T0, 4.0), ("i", "a", sec(3600), 5.0)]
    resets = [tuple(r) for r in metrics.counter_resets(clean).collect()]
    assert resets == [("i", "a", sec(3600), 14.0, 3.0)]
    gaps = sorted(map(tuple, metrics.scrape_gaps(samples).collect()), key=str)
    assert gaps == [("i", sec(15), sec(45), 2), ("i", sec(60), None, 1)]
    ratio = [tuple(r) for r in metrics.up_ratio(samples).collect()]
    assert ratio == [("i", T0, 5, 2, 0.4)]


def test_label_check_matches_after_cleaning(spark):
    rows = [
        ("shopping_events_total", "j", "i", "Page_Loaded", sec(0), 1.0),
        ("shopping_events_total", "j", "i", "checking_out ", sec(0), 1.0),
        ("shopping_events_total", "j", "i", "page_loaded", sec(0), 1.0),
        ("shopping_events_total", "j", "i", None, sec(0), float("nan")),
        ("shopping_events_total", "j", "i", "nothing", sec(0), 1.0),
    ]
    got = {r.topic: r.cleaned_match for r in metrics.label_check(spark.createDataFrame(rows, SAMPLES), ["page_loaded", "checking_out"]).collect()}
    assert got == {"Page_Loaded": "page_loaded", "checking_out ": "checking_out", None: None, "nothing": None}


def test_topic_samples_and_filled_ticks(spark):
    rows = [("a", 0, i, sec(s), b"x") for i, s in enumerate([0, 1, 14.999, 15, 46])] + [("b", 0, 0, sec(20), b"x")]
    recs = spark.createDataFrame(rows, REC)
    sparse = sorted(map(tuple, metrics.topic_samples(recs).collect()))
    assert sparse == [("a", sec(15), 3), ("a", sec(30), 4), ("a", sec(60), 5), ("b", sec(30), 1)]
    filled = sorted(map(tuple, metrics.topic_samples_filled(recs).collect()))
    assert filled == [("a", sec(15), 3), ("a", sec(30), 4), ("a", sec(45), 4), ("a", sec(60), 5),
                      ("b", sec(30), 1), ("b", sec(45), 1), ("b", sec(60), 1)]
    lines = {r.line for r in metrics.metric_lines(metrics.topic_totals(recs)).collect()}
    assert 'shopping_events_total{topic="a"} 5.0' in lines and len(lines) == 4


EVENTS = "topic string, partition int, offset bigint, timestamp timestamp, shopping_timestamp timestamp, action_type string, target string, value string, url string"


def test_rollup_levels_sum_and_null_action_is_a_group(spark):
    rows = [
        ("t1", 0, 0, T0, sec(1), "click", None, None, None),
        ("t1", 0, 1, T0, sec(2), None, None, None, None),
        ("t2", 0, 0, T0, sec(86400), "click", None, None, None),
        ("t2", 0, 1, T0, None, "click", None, None, None),
    ]
    got = {(r.level, r.day, r.topic, r.action_type): r.event_count for r in traffic.action_topic_rollup(spark.createDataFrame(rows, EVENTS)).collect()}
    d0, d1 = T0.date(), (T0 + dt.timedelta(days=1)).date()
    assert got == {
        ("day_topic_action", d0, "t1", "click"): 1, ("day_topic_action", d0, "t1", None): 1,
        ("day_topic_action", d1, "t2", "click"): 1, ("day_topic", d0, "t1", None): 2,
        ("day_topic", d1, "t2", None): 1, ("day", d0, None, None): 2, ("day", d1, None, None): 1,
        ("all", None, None, None): 3,
    }


def test_top_terms_normalise_and_break_ties_by_code_point(spark):
    texts = ["Lamp", " lamp ", "la\tmp", "café", "café", "b", "a", "Z"]
    rows = [("t", 0, i, T0, sec(i), "search", None, v, None) for i, v in enumerate(texts)]
    rows.append(("t", 0, 99, T0, sec(1), "Search", None, "lamp", None))
    terms = search.search_terms(spark.createDataFrame(rows, EVENTS))
    top = [(r.rank, r.term, r.search_count) for r in search.top_search_terms(terms, k=4).orderBy("rank").collect()]
    assert top == [(1, "café", 2), (2, "lamp", 2), (3, "a", 1), (4, "b", 1)]
    n = search.approx_distinct_search_terms(terms).first().distinct_terms
    assert n == 6


def test_burst_minute_against_hour_baseline(spark):
    rows = [("t", 0, i, T0, T0 + dt.timedelta(minutes=m), "click", None, None, None)
            for i, m in enumerate([m for m in range(0, 60) for _ in range(2)])]
    rows += [("t", 0, 1000 + i, T0, T0 + dt.timedelta(minutes=60, seconds=i % 60), "search", None, None, None) for i in range(300)]
    got = [tuple(r) for r in traffic.action_burst_minutes(spark.createDataFrame(rows, EVENTS)).collect()]
    assert got == [(T0 + dt.timedelta(minutes=60), 300, 2.0)]


def test_url_hosts_lower_cased(spark):
    urls = ["https://Shop.Example/x", "http://m.shop.example?q=1", "shop.example/no-scheme", "ftp://h#frag", None]
    rows = [("t", 0, i, T0, T0, "click", None, None, u) for i, u in enumerate(urls)]
    got = sorted((r.host, r.record_count) for r in traffic.url_host_counts(spark.createDataFrame(rows, EVENTS)).collect())
    assert got == [("h", 1), ("m.shop.example", 1), ("shop.example", 1)]


def test_publish_delay_quantiles_ordered(spark):
    rows = [("t", 0, i, sec(i * 2), sec(i), "click", None, None, None) for i in range(1000)]
    r = traffic.publish_delay_quantiles(spark.createDataFrame(rows, EVENTS)).first()
    assert r.record_count == 1000 and r.max_delay == 999.0
    assert abs(r.p50 - 500) <= 10 and abs(r.p90 - 900) <= 10 and r.p50 <= r.p90 <= r.p99 <= r.max_delay


def test_partition_rate_shares_sum_to_one(spark):
    rows = [("a", p, i, sec(s), b"x") for i, (p, s) in enumerate([(0, 1), (0, 2), (1, 3), (0, 70)])]
    got = sorted(map(tuple, traffic.partition_rate_per_minute(spark.createDataFrame(rows, REC)).collect()))
    assert got == [("a", 0, T0, 2, 2 / 3), ("a", 0, sec(60), 1, 1.0), ("a", 1, T0, 1, 1 / 3)]


def test_consumer_lag_history_as_of_each_commit(spark):
    recs = spark.createDataFrame(
        [("t", 0, 0, sec(1.2), b"x"), ("t", 0, 1, sec(1.7), b"x"), ("t", 0, 2, sec(3.1), b"x"), ("u", 0, 0, sec(9), b"x")], REC
    )
    commits = spark.createDataFrame(
        [("g", "t", 0, 0, sec(0.5), None), ("g", "t", 0, 1, sec(1.5), None), ("g", "t", 0, 1, sec(1.5), "m"),
         ("g", "t", 0, 2, sec(3.1), None), ("g", "v", 0, 0, sec(2), None)], COMMITS
    )
    got = sorted((r.topic, r.commit_time, r.log_end_offset, r.lag) for r in offsets.consumer_lag_history(commits, recs).collect())
    assert got == [("t", sec(0.5), 0, 0), ("t", sec(1.5), 1, 0), ("t", sec(3.1), 3, 1), ("v", sec(2), 0, 0)]


def test_search_burst_terms_against_own_history(spark):
    rows = [("t", 0, i, T0, T0 + dt.timedelta(minutes=m), "search", None, "Lamp", None) for i, m in enumerate(range(0, 60))]
    rows += [("t", 0, 100 + i, T0, T0 + dt.timedelta(minutes=60, seconds=i), "search", None, " lamp", None) for i in range(30)]
    rows += [("t", 0, 200 + i, T0, T0 + dt.timedelta(minutes=61), "search", None, "desk", None) for i in range(25)]
    got = sorted(map(tuple, search.search_burst_terms(spark.createDataFrame(rows, EVENTS)).collect()))
    assert got == [(T0 + dt.timedelta(minutes=60), "lamp", 30, 1.0), (T0 + dt.timedelta(minutes=61), "desk", 25, 0.0)]


def test_counter_record_reconcile(spark):
    samples = spark.createDataFrame([
        ("shopping_events_total", "j", "i1", "a", sec(0), 0.0),
        ("shopping_events_total", "j", "i1", "a", sec(30), 2.0),
        ("shopping_events_total", "j", "i2", "a", sec(10), 5.0),
        ("shopping_events_total", "j", "i2", "a", sec(40), 6.0),
    ], SAMPLES)
    recs = spark.createDataFrame([("a", 0, 0, sec(5), b"x"), ("a", 0, 1, sec(6), b"x"), ("b", 0, 0, sec(7), b"x")], REC)
    got = sorted(map(tuple, metrics.counter_record_reconcile(metrics.clean_samples(samples), recs).collect()))
    assert got == [("a", T0, 3.0, 2, 1.0), ("b", T0, 0.0, 1, -1.0)]


def test_window_close_latency(spark):
    from shoptrail.operators import arrival

    def ev(i, hour, minute):
        return ("t", 0, i, T0 + dt.timedelta(hours=hour, minutes=59), T0 + dt.timedelta(hours=hour, minutes=minute),
                "click", None, None, None)

    rows = [ev(0, 0, 10), ev(1, 0, 50), ev(2, 1, 30), ev(3, 2, 65)]
    got = sorted(map(tuple, arrival.window_close_latency(spark.createDataFrame(rows, EVENTS)).collect()))
    m = lambda x: T0 + dt.timedelta(minutes=x)
    hour = lambda h: T0 + dt.timedelta(hours=h)
    assert got == [
        (m(10), m(11), "click", hour(0), 2940.0),
        (m(50), m(51), "click", hour(1), 4140.0),
        (m(90), m(91), "click", hour(2), 5340.0),
    ]


def test_echo_share_by_hour(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, action_type string, target string, value string, url string"
    f = ("add_to_cart", "btn", "Added X", "https://shop.example/x")
    rows = [
        ("added_to_cart", 0, 0, sec(0.2), *f),
        ("product_availability", 0, 0, sec(0.5), *f),
        ("product_availability", 0, 1, sec(100), *f),
        ("product_variant_selected", 0, 0, sec(3700), "click", "v", "c", "u"),
    ]
    got = sorted(map(tuple, offsets.echo_share_by_hour(spark.createDataFrame(rows, schema)).collect()))
    assert got == [("product_availability", T0, 2, 1, 0.5), ("product_variant_selected", sec(3600), 1, 0, 0.0)]


def test_client_clock_skew_groups_by_client(spark):
    def rec(i, delay, client):
        body = {"shopping_timestamp": "2024-01-01T00:00:00Z", "action_type": "click"}
        if client is not None:
            body["client"] = client
        return ("t", 0, i, sec(delay), json.dumps(body).encode())

    rows = [rec(0, 1, "app-1"), rec(1, 3, "app-1"), rec(1, 3, "app-1"), rec(2, -2, None)]
    got = {r.client: (r.record_count, r.max_delay) for r in traffic.client_clock_skew(spark.createDataFrame(rows, REC)).collect()}
    assert got == {"app-1": (2, 3.0), None: (1, -2.0)}


def test_late_events_report_the_rows_they_drop(spark, small):
    from pyspark.sql import Observation

    from shoptrail.plans import reports

    dropped = Observation()
    reports.late_events(spark, small, dropped).collect()
    assert dropped.get["dropped_rows"] == reports.late_drop_report(spark, small).count() > 0

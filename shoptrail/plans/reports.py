"""Batch reports over stored topic records, commits and metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import use_utc
from shoptrail.operators import arrival, metrics, offsets, quality, search, traffic
from shoptrail.functions.payload import decode_payload, encode_event_bytes, parse_payload
from shoptrail.operators.events import (
    encode_events,
    events_table,
    extract_fields,
    format_records as render_records,
    stamp_events,
)
from shoptrail.operators.events import shopping_events
from shoptrail.operators.windows import event_window
from shoptrail.operators.windows import window_counts
from shoptrail.plans import common
from shoptrail.sources.tables import read_table
from shoptrail.sources.topics import catalog_topics


# Event fields each report parses; the rest of the payload is skipped.
TIME = ["shopping_timestamp"]
TIME_ACTION = ["shopping_timestamp", "action_type"]
SEARCH = ["shopping_timestamp", "action_type", "value"]


# --- events --------------------------------------------------------------

def parsed_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed events table: the five event fields of each shopping record."""
    return events_table(common.events(spark, base))


def stamped_events(spark: SparkSession, base: str) -> DataFrame:
    """Events stamped with the caller's time column (the publish time)."""
    actions = common.events(spark, base).drop("shopping_timestamp")
    return stamp_events(actions, "timestamp").select(
        "topic", "partition", "offset", "shopping_timestamp", "action_type", "target", "value", "url"
    )


def formatted_records(spark: SparkSession, base: str) -> DataFrame:
    """Each shopping record as a labelled text block."""
    return render_records(common.distinct_shopping(spark, base))


def decoded_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Each shopping record's payload bytes as UTF-8 text (U+FFFD for
    invalid bytes); every other record column is dropped but the key."""
    records = common.distinct_shopping(spark, base)
    return records.select("topic", "partition", "offset", decode_payload("value").alias("text"))


def encoded_events(spark: SparkSession, base: str) -> DataFrame:
    """Canonical JSON payload of each parsed shopping event (all five keys,
    nulls kept, microsecond UTC time)."""
    return encode_events(common.events(spark, base), keep=["topic", "partition", "offset"])


def flattened_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The five event fields after encoding each event and parsing it back;
    equal to the parsed events table."""
    events = common.events(spark, base)
    return events.select(
        "topic", "partition", "offset",
        parse_payload(encode_event_bytes()).alias("event"),
    ).select("topic", "partition", "offset", "event.*")


# Fields looked up by name in every payload; 'client' is an optional key
# some producers add.
LOOKUP_FIELDS = ["shopping_timestamp", "action_type", "target", "value", "url", "client"]


def looked_up_fields(spark: SparkSession, base: str) -> DataFrame:
    """Named fields looked up in any JSON payload, as text, beside the topic."""
    records = common.distinct_shopping(spark, base).select("topic", "partition", "offset", "value")
    return extract_fields(records, LOOKUP_FIELDS)


def event_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each timed event's one-minute window bounds."""
    events = common.events(spark, base, TIME)
    return events.select("topic", "partition", "offset", "shopping_timestamp", event_window().alias("w")).select(
        "topic", "partition", "offset", "shopping_timestamp",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
    )


# --- window counts -------------------------------------------------------

def action_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute action counts over all stored records, open windows included."""
    return window_counts(common.events(spark, base, TIME_ACTION), "action_type")


def topic_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return window_counts(common.events(spark, base, TIME_ACTION), ["topic", "action_type"])


def element_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return window_counts(common.events(spark, base, ["shopping_timestamp", "target"]), "target")


# --- traffic -------------------------------------------------------------

def topic_action_matrix(spark: SparkSession, base: str) -> DataFrame:
    return traffic.topic_action_matrix(common.events(spark, base, ["action_type"]))


def action_topic_rollup(spark: SparkSession, base: str) -> DataFrame:
    return traffic.action_topic_rollup(common.events(spark, base, TIME_ACTION))


def publish_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return traffic.publish_delay_quantiles(common.events(spark, base, TIME))


def client_clock_skew(spark: SparkSession, base: str) -> DataFrame:
    return traffic.client_clock_skew(common.shopping_records(spark, base))


def late_share_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return traffic.late_share_by_hour(common.events(spark, base, TIME))


def action_burst_minutes(spark: SparkSession, base: str) -> DataFrame:
    return traffic.action_burst_minutes(common.events(spark, base, TIME))


def ingest_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return traffic.ingest_rate_per_minute(common.records(spark, base))


def topic_partition_skew(spark: SparkSession, base: str) -> DataFrame:
    return traffic.topic_partition_skew(common.distinct_all(spark, base))


def partition_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return traffic.partition_rate_per_minute(common.distinct_all(spark, base))


def url_host_counts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.url_host_counts(common.events(spark, base, ["shopping_timestamp", "url"]))


# --- search --------------------------------------------------------------

def approx_distinct_search_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.approx_distinct_search_terms(search.search_terms(common.events(spark, base, SEARCH)))


def top_search_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.top_search_terms(search.search_terms(common.events(spark, base, SEARCH)))


def search_burst_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.search_burst_terms(common.events(spark, base, SEARCH))


# --- payload quality -----------------------------------------------------

def payload_statuses(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_checks(common.shopping_records(spark, base))


def payload_error_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_error_summary(payload_statuses(spark, base))


def payload_key_drift(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_key_drift(common.shopping_records(spark, base))


def event_time_formats(spark: SparkSession, base: str) -> DataFrame:
    return quality.event_time_formats(common.shopping_records(spark, base))


def payload_field_types(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_field_types(common.shopping_records(spark, base))


def payload_size_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.payload_size_profile(common.records(spark, base))


def unknown_actions(spark: SparkSession, base: str) -> DataFrame:
    return quality.unknown_actions(common.events(spark, base, ["action_type"]), read_table(spark, base, "action_catalog"))


def topic_retention_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.topic_retention_check(common.distinct_all(spark, base), read_table(spark, base, "topic_catalog"))


def topic_catalog_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.topic_catalog_check(common.distinct_all(spark, base), read_table(spark, base, "topic_catalog"))


# --- records and offsets -------------------------------------------------

def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return offsets.offset_gaps(common.records(spark, base))


def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return offsets.retry_duplicates(common.records(spark, base))


def echo_messages(spark: SparkSession, base: str) -> DataFrame:
    return offsets.echo_messages(common.events(spark, base))


def echo_share_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return offsets.echo_share_by_hour(common.events(spark, base))


def _commits(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "offset_commits")


def latest_offset_commits(spark: SparkSession, base: str) -> DataFrame:
    return offsets.latest_offset_commits(_commits(spark, base))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    current = offsets.latest_offset_commits(_commits(spark, base))
    return offsets.consumer_lag(current, common.records(spark, base))


def consumer_lag_history(spark: SparkSession, base: str) -> DataFrame:
    return offsets.consumer_lag_history(_commits(spark, base), common.distinct_all(spark, base))


def commit_regressions(spark: SparkSession, base: str) -> DataFrame:
    return offsets.commit_regressions(_commits(spark, base))


# --- metrics -------------------------------------------------------------

def topic_totals(spark: SparkSession, base: str) -> DataFrame:
    return metrics.topic_totals(common.distinct_shopping(spark, base))


def metric_lines(spark: SparkSession, base: str) -> DataFrame:
    return metrics.metric_lines(metrics.topic_totals(common.distinct_shopping(spark, base)))


def topic_samples(spark: SparkSession, base: str) -> DataFrame:
    return metrics.topic_samples(common.distinct_shopping(spark, base))


def topic_samples_filled(spark: SparkSession, base: str) -> DataFrame:
    return metrics.topic_samples_filled(common.distinct_shopping(spark, base))


def _samples(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "metric_samples")


def metric_sample_cleaning(spark: SparkSession, base: str) -> DataFrame:
    return metrics.clean_samples(_samples(spark, base))


def metric_counter_increase(spark: SparkSession, base: str) -> DataFrame:
    return metrics.counter_increase(metrics.clean_samples(_samples(spark, base)))


def metric_counter_resets(spark: SparkSession, base: str) -> DataFrame:
    return metrics.counter_resets(metrics.clean_samples(_samples(spark, base)))


def metric_scrape_gaps(spark: SparkSession, base: str) -> DataFrame:
    return metrics.scrape_gaps(_samples(spark, base))


def metric_up_ratio(spark: SparkSession, base: str) -> DataFrame:
    return metrics.up_ratio(_samples(spark, base))


def counter_record_reconcile(spark: SparkSession, base: str) -> DataFrame:
    clean = metrics.clean_samples(_samples(spark, base))
    return metrics.counter_record_reconcile(clean, common.distinct_shopping(spark, base))


def metric_label_check(spark: SparkSession, base: str) -> DataFrame:
    known = catalog_topics(read_table(spark, base, "topic_catalog"), kind=None)
    return metrics.label_check(_samples(spark, base), known)


# --- hour-by-hour arrival ------------------------------------------------

def watermark_progress(spark: SparkSession, base: str) -> DataFrame:
    return arrival.watermark_progress(common.events(spark, base, TIME))


def _thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Arrival batches from the parsed event times alone, before
    de-duplication: maxima ignore repeats, so no shuffle is needed for them."""
    raw = shopping_events(common.records(spark, base), common.shopping_topics(spark, base), dedupe=False, fields=TIME)
    return arrival.arrival_batches(raw)


def late_events(spark: SparkSession, base: str, dropped: Observation | None = None) -> DataFrame:
    """Closed-window counts; ``dropped`` observes the rows that the watermark drops."""
    return arrival.late_events(common.events(spark, base, TIME_ACTION), batches=_thresholds(spark, base), dropped=dropped)


def late_drop_report(spark: SparkSession, base: str) -> DataFrame:
    return arrival.late_drop_report(common.events(spark, base, TIME_ACTION), batches=_thresholds(spark, base))


def running_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return arrival.running_window_counts(common.events(spark, base, TIME_ACTION), batches=_thresholds(spark, base))


def window_close_latency(spark: SparkSession, base: str) -> DataFrame:
    return arrival.window_close_latency(common.events(spark, base, TIME_ACTION), batches=_thresholds(spark, base))


def closed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Closed-window counts with the hourly batch that a stream emits each in."""
    return arrival.closed_windows(common.events(spark, base, TIME_ACTION), batches=_thresholds(spark, base))


def stream_batch_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return arrival.stream_batch_reconcile(common.events(spark, base, TIME_ACTION), batches=_thresholds(spark, base))

"""Ready-made jobs and reports on ``visitor_events``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoptrail.config import run_folder, use_utc
from shoptrail.operators import checkout, visits
from shoptrail.sinks.documents import DocumentCollection
from shoptrail.sources.tables import read_table
from shoptrail.sources.topics import stream_table
from shoptrail.streaming.carts import start_abandoned_carts
from shoptrail.streaming.jobs import run_to_end

#: Sessions before this time teach the checkout model.
TRAIN_BEFORE = "2024-01-22 00:00:00"


def _events(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "visitor_events")


def _written(rows: DataFrame, name: str) -> DataFrame:
    out = run_folder(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(out)
    return rows.sparkSession.read.parquet(out)


def _session_events(spark: SparkSession, base: str) -> DataFrame:
    """Events with their sessions, written once for reports that read them several times."""
    return _written(visits.session_events(_events(spark, base)), "session-events")


def visitor_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the sessions table."""
    return _written(visits.sessions(visits.session_events(_events(spark, base))), "sessions")


def visitor_action_dedupe_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the events without double clicks and copies on a second topic."""
    return _written(visits.distinct_actions(_events(spark, base)), "distinct-actions")


def visitor_identity_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the table from visitors to the people behind them."""
    return _written(visits.visitor_people(_events(spark, base)), "visitor-people")


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    return visits.purchase_funnel(_session_events(spark, base))


def products_carted_together(spark: SparkSession, base: str) -> DataFrame:
    return visits.products_carted_together(visits.session_events(_events(spark, base)))


def search_to_cart(spark: SparkSession, base: str) -> DataFrame:
    return visits.search_to_cart(_events(spark, base))


def active_visitors(spark: SparkSession, base: str) -> DataFrame:
    return visits.active_visitors(_events(spark, base))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    return visits.visitor_retention(_events(spark, base))


def checkout_prediction_job(spark: SparkSession, base: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Score later sessions at their first cart add by what earlier ones teach."""
    cases = _written(checkout.cart_cases(_session_events(spark, base)), "cart-cases")
    return checkout.checkout_chances(cases, train_before)


def abandoned_cart_job(
    spark: SparkSession, base: str, checkpoint: str | None = None, collection: str | None = None
) -> DataFrame:
    """Stream the events and collect abandoned carts. With the checkpoint and
    collection of an earlier run, it goes on where that one stopped."""
    root = run_folder(spark, "abandoned-carts")
    schema = _events(spark, base).schema
    carts = DocumentCollection(collection or os.path.join(root, "carts"), keys=("visitor_id", "session_start"))
    events = stream_table(spark, base, "visitor_events.parquet", schema=schema)
    run_to_end(start_abandoned_carts(events, carts, checkpoint or os.path.join(root, "checkpoint")))
    found = carts.read(spark)
    if found is None:
        return spark.createDataFrame(
            [], "visitor_id long, session_start timestamp, last_add_time timestamp, product_ids array<long>"
        )
    return found.select("visitor_id", "session_start", "last_add_time", "product_ids")

"""Stream of abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.config import WATERMARK_DELAY
from shoptrail.operators.visits import CART_TOPIC, CHECKOUT_TOPIC, PAUSE_SECONDS
from shoptrail.sinks.documents import DocumentCollection


def abandoned_carts(events: DataFrame, delay: str = WATERMARK_DELAY, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Closed sessions with products in the cart that no checkout followed.

    State holds a session's cart adds and its last checkout until the
    watermark closes the session.
    """
    # Naming the event time keeps this filter behind the watermark, which
    # events without a visitor move on too.
    known = F.when(F.col("event_time").isNotNull(), F.col("visitor_id")).isNotNull()
    # A session window ends where its gap does; a pause of exactly the limit still belongs to the session.
    session = F.session_window("event_time", f"{pause_seconds} seconds 1 microsecond")
    place = F.struct("event_time", "event_id")
    add = F.struct(place.alias("place"), "product_id")
    carts = (
        events.withWatermark("event_time", delay)
        .filter(known)
        .dropDuplicates(["event_id", "event_time"])
        .groupBy("visitor_id", session.alias("session"))
        .agg(
            F.collect_list(F.when(F.col("topic") == CART_TOPIC, add)).alias("adds"),
            F.max(F.when(F.col("topic") == CHECKOUT_TOPIC, place)).alias("paid"),
        )
    )
    left = F.filter("adds", lambda x: F.col("paid").isNull() | (x["place"] > F.col("paid")))
    products = F.array_sort(F.array_distinct(F.array_compact(F.col("cart.product_id"))))
    return (
        carts.select("visitor_id", F.col("session.start").alias("session_start"), left.alias("cart"))
        .filter(F.size("cart") > 0)
        .select(
            "visitor_id", "session_start",
            F.array_max("cart.place")["event_time"].alias("last_add_time"), products.alias("product_ids"),
        )
    )


def start_abandoned_carts(
    events: DataFrame,
    documents: DocumentCollection,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each abandoned cart once, when its session closes."""
    return (
        abandoned_carts(events, delay).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda df, batch_id: documents.write_batch(df, batch_id))
        .start()
    )

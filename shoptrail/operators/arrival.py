"""Watermark semantics of a stream whose records arrive hour by hour.

When stored records are replayed as one micro-batch per publish hour, the
outcome of the watermarked window count is fully determined by per-hour
maxima of event time: the watermark after batch k is the greatest event
time so far (cut to milliseconds) minus the delay, and a record of batch k
is dropped as late when its window ended at or before the watermark in
force during batch k-1 (one batch of grace, as Spark decides lateness
against the previous batch's watermark). These operators compute that
outcome declaratively, so a month of hourly batches is one distributed job
instead of hundreds of sequential micro-batches. ``shoptrail.streaming``
runs the same arrival as a real stream, and tests check the two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shoptrail.config import WATERMARK_DELAY, WINDOW
from shoptrail.functions.timeutil import minus_delay, to_millis
from shoptrail.operators.windows import event_window

def arrival_batches(events: DataFrame, batch: str = "hour", delay: str = WATERMARK_DELAY) -> DataFrame:
    """One row per arrival batch: record count, watermark in force during
    it, watermark after it, and the late-drop threshold its records face.

    The running maximum is a window over per-batch aggregates (one row per
    hour of the span), not over records. Maxima ignore repeated rows, so
    when only the thresholds are needed the input may be the parsed records
    before de-duplication (``record_count`` then counts rows, not records).
    """
    per_batch = events.groupBy(F.date_trunc(batch, "timestamp").alias("batch_start")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.max(to_millis("shopping_timestamp")).alias("batch_max"),
    )
    upto = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    prior = Window.orderBy("batch_start")
    everything = Window.partitionBy()
    with_max = per_batch.withColumn("max_after", F.max("batch_max").over(upto))
    return (
        with_max.withColumn("max_before", F.lag("max_after", 1).over(prior))
        .withColumn("max_before_prev", F.lag("max_after", 2).over(prior))
        .select(
            "batch_start",
            "record_count",
            minus_delay("max_before", delay).alias("watermark_in_force"),
            minus_delay("max_after", delay).alias("watermark_after"),
            minus_delay("max_before_prev", delay).alias("drop_threshold"),
            minus_delay(F.max("batch_max").over(everything), delay).alias("final_watermark"),
        )
    )


def watermark_progress(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    return arrival_batches(events, delay=delay).select(
        "batch_start", "record_count", "watermark_in_force", "watermark_after"
    )


def _with_batch(events: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach each record's batch thresholds. The batch table has one row
    per hour of the span; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold, else it shuffles."""
    side = batches.select("batch_start", "drop_threshold", "final_watermark")
    return events.withColumn("batch_start", F.date_trunc("hour", "timestamp")).join(side, "batch_start")


def late_flagged_events(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Events with a time, each with its batch, window and whether the
    watermark drops it as late. ``batches`` defaults to the arrival batches
    of ``events`` themselves."""
    batches = batches if batches is not None else arrival_batches(events, delay=delay)
    timed = events.filter(F.col("shopping_timestamp").isNotNull()).withColumn(
        "window", event_window(window)
    )
    joined = _with_batch(timed, batches)
    late = F.coalesce(F.col("window.end") <= F.col("drop_threshold"), F.lit(False))
    return joined.withColumn("dropped", late)


def _kept_counts(flagged: DataFrame) -> DataFrame:
    return (
        flagged.filter(~F.col("dropped"))
        .groupBy("window", "action_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.max("final_watermark").alias("final_watermark"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "action_type",
            "event_count",
            "final_watermark",
        )
    )


def running_window_counts(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Final per-window counts of an update-mode stream: every window with a
    kept record, open or closed."""
    return _kept_counts(late_flagged_events(events, window, delay, batches)).drop("final_watermark")


def late_events(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
    dropped: Observation | None = None,
) -> DataFrame:
    """Closed-window counts of an append-mode stream: windows ending at or
    before the final watermark, late records excluded.

    ``dropped`` observes how many records the watermark drops, as
    ``dropped_rows``, while the counts are worked out."""
    flagged = late_flagged_events(events, window, delay, batches)
    if dropped is not None:
        flagged = flagged.observe(dropped, F.count_if("dropped").alias("dropped_rows"))
    counts = _kept_counts(flagged)
    return counts.filter(F.col("window_end") <= F.col("final_watermark")).drop("final_watermark")


def late_drop_report(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Every record the watermark drops, with the threshold it failed."""
    return late_flagged_events(events, window, delay, batches).filter(F.col("dropped")).select(
        "topic",
        "partition",
        "offset",
        "batch_start",
        F.col("window.start").alias("window_start"),
        "action_type",
        F.col("drop_threshold").alias("watermark"),
    )


def stream_batch_reconcile(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Closed windows where late drops made the stream's count differ from
    a full batch recount."""
    flagged = late_flagged_events(events, window, delay, batches)
    counts = (
        flagged.groupBy("window", "action_type")
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.count(F.when(~F.col("dropped"), 1)).alias("stream_count"),
            F.max("final_watermark").alias("final_watermark"),
        )
        .filter(F.col("window.end") <= F.col("final_watermark"))
    )
    return counts.filter(F.col("batch_count") != F.col("stream_count")).select(
        F.col("window.start").alias("window_start"),
        "action_type",
        "batch_count",
        "stream_count",
        (F.col("batch_count") - F.col("stream_count")).alias("missing"),
    )


def closed_windows(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Counts of the windows that the watermark reaches, each with the arrival
    batch after which it first did (``closed_by_batch``) and the batch after
    that, which a stream emits the window in (``emitted_in_batch``; null if the
    window closes after the last one).

    Batch b closes the window ends in (watermark after the previous batch,
    watermark after b]. That range join is an equi-join on the hour of the
    window end: each batch is spread over the hours its range covers (a
    bounded table, one row per batch and hour), so no window meets more
    than the batches of its own hour.
    """
    batches = batches if batches is not None else arrival_batches(events, delay=delay)
    order = Window.orderBy("batch_start")
    ranges = batches.select(
        "batch_start",
        F.lead("batch_start").over(order).alias("next_batch"),
        F.lag("watermark_after").over(order).alias("low"),
        F.col("watermark_after").alias("high"),
    ).filter(F.col("high").isNotNull() & (F.col("low").isNull() | (F.col("high") > F.col("low"))))
    first_hour = F.date_trunc("hour", F.coalesce("low", "high"))
    spread = ranges.select(
        "batch_start", "next_batch", "low", "high",
        F.explode(F.sequence(first_hour, F.date_trunc("hour", "high"), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    # The first closing batch has no lower bound: every earlier window end
    # is clamped to its hour, found once as a single value.
    first_high = ranges.agg(F.min("high").alias("h")).first().h
    if first_high is None:
        first_high = "9999-12-31 00:00:00"
    closed = running_window_counts(events, window, delay, batches).withColumn(
        "hour",
        F.greatest(F.date_trunc("hour", "window_end"), F.date_trunc("hour", F.lit(first_high).cast("timestamp"))),
    )
    matched = closed.join(spread, "hour").filter(
        (F.col("window_end") <= F.col("high")) & (F.col("low").isNull() | (F.col("window_end") > F.col("low")))
    )
    return matched.select(
        "window_start",
        "window_end",
        "action_type",
        "event_count",
        F.col("batch_start").alias("closed_by_batch"),
        F.col("next_batch").alias("emitted_in_batch"),
    )


def window_close_latency(
    events: DataFrame,
    window: str = WINDOW,
    delay: str = WATERMARK_DELAY,
    batches: DataFrame | None = None,
) -> DataFrame:
    """For every window with a kept record, the arrival batch after which
    the watermark first reached its end (the batch that lets it close), and
    how much publish time passed between the window's end and the end of
    that batch. Windows the watermark never reaches are left out."""
    batch_end = F.col("closed_by_batch") + F.expr("INTERVAL 1 HOUR")
    delay_us = (F.unix_micros(batch_end) - F.unix_micros("window_end")).cast("double")
    return closed_windows(events, window, delay, batches).select(
        "window_start", "window_end", "action_type", "closed_by_batch", (delay_us / 1_000_000).alias("close_delay_seconds")
    )

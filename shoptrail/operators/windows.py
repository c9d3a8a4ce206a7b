"""Event-time window counts, for stored tables and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.config import WINDOW


def event_window(window: str = WINDOW, slide: str | None = None, time_col: str = "shopping_timestamp"):
    """Epoch-aligned half-open windows ``[start, end)`` of the event time.

    Rows with a null time belong to no window. With ``slide`` each event
    falls in ``window / slide`` overlapping windows.
    """
    if slide:
        return F.window(time_col, window, slide)
    return F.window(time_col, window)


def window_counts(
    events: DataFrame,
    keys: str | list[str] = "action_type",
    window: str = WINDOW,
    slide: str | None = None,
    time_col: str = "shopping_timestamp",
) -> DataFrame:
    """Rows per event-time window and grouping key(s).

    A null key is a group of its own. Spark plans a partial count before
    the shuffle, so a hot key costs one row per task, not one per event.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        events.groupBy(event_window(window, slide, time_col).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "event_count",
        )
    )

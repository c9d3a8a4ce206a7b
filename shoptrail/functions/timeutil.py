"""Time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis(c: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds, as Spark's watermark does."""
    return F.date_trunc("millisecond", _col(c))


def minus_delay(c: Column | str, delay: str) -> Column:
    return _col(c) - F.expr(f"INTERVAL {delay}")


def tick_after(c: Column | str, seconds: int) -> Column:
    """The first tick strictly after a time, ticks being whole multiples of
    ``seconds`` since the epoch."""
    micros = F.unix_micros(_col(c))
    step = seconds * 1_000_000
    return F.timestamp_micros((F.floor(micros / F.lit(step)) + 1) * F.lit(step))

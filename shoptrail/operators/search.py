"""Search-term reports: distinct terms per day and the daily top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import search_term

TOP_TERMS = 10
# Terms are first ranked inside this many hash buckets per day, so that no
# single task sorts all of a day's distinct terms.
TERM_BUCKETS = 64


def search_terms(events: DataFrame) -> DataFrame:
    """Normalised search texts per day, with how many searches sent them.

    Searches are first counted per day and exact text in the JVM (a partial
    aggregate, so a burst of one text costs one row per task); only the
    distinct texts then pass through the Python normaliser, and equal terms
    are summed again.
    """
    raw = (
        events.filter(
            (F.col("action_type") == "search")
            & F.col("shopping_timestamp").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy(F.to_date("shopping_timestamp").alias("day"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return raw.select("day", search_term("value").alias("term"), "n")


def approx_distinct_search_terms(terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct search texts per day; ``rsd`` is
    the relative standard deviation of the estimate."""
    return terms.groupBy("day").agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))


def top_search_terms(terms: DataFrame, k: int = TOP_TERMS, buckets: int = TERM_BUCKETS) -> DataFrame:
    """The ``k`` most frequent search texts per day; ties go to the text
    that sorts first by code point.

    Counting is a partial-then-final hash aggregate, so a hot term costs one
    row per task. The ranking is exact and two-level: the top ``k`` of each
    hash bucket first, then the top ``k`` of those per day.
    """
    counts = terms.groupBy("day", "term").agg(F.sum("n").cast("bigint").alias("search_count"))
    order = [F.col("search_count").desc(), F.col("term").asc()]
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets))
    local = (
        counts.withColumn("b", bucket)
        .withColumn("r", F.row_number().over(Window.partitionBy("day", "b").orderBy(*order)))
        .filter(F.col("r") <= k)
    )
    return (
        local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "term", "search_count")
    )


def search_burst_terms(
    events: DataFrame,
    history_minutes: int = 60,
    min_searches: int = 20,
    factor: float = 10.0,
) -> DataFrame:
    """Search texts whose count in an event-time minute jumps far above
    their own mean over the preceding ``history_minutes`` minutes (empty
    minutes count as zero), to tell bot bursts from real demand.

    Searches are counted per minute and exact text in the JVM first; the
    normaliser then runs once per distinct (minute, text). The baseline is a
    range window per term over its per-minute counts, so a hot term's group
    is bounded by the minutes of the time span, not by its searches.
    """
    per_text = (
        events.filter(
            (F.col("action_type") == "search")
            & F.col("shopping_timestamp").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy(F.date_trunc("minute", "shopping_timestamp").alias("window_start"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_term = (
        per_text.select("window_start", search_term("value").alias("term"), "n")
        .groupBy("window_start", "term")
        .agg(F.sum("n").cast("bigint").alias("search_count"))
    )
    minute_no = (F.unix_seconds("window_start") / 60).cast("bigint")
    history = Window.partitionBy("term").orderBy(minute_no).rangeBetween(-history_minutes, -1)
    return (
        per_term.withColumn(
            "baseline", F.coalesce(F.sum("search_count").over(history), F.lit(0)) / F.lit(float(history_minutes))
        )
        .filter((F.col("search_count") >= min_searches) & (F.col("search_count") > F.lit(factor) * F.col("baseline")))
        .select("window_start", "term", "search_count", "baseline")
    )

"""Per-topic event counters and scraped metric samples.

The counter the clickstream exposes is a running total of events per topic.
Here it is computed from the records (a topic appears with its first
event), sampled on 15-second ticks as a scraper would, rendered as metric
exposition text, and the scraped samples themselves are cleaned and
audited: increases across restarts, resets, scrape outages, success ratio
and label hygiene.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.config import METRIC_HELP, METRIC_NAME, SCRAPE_SECONDS
from shoptrail.functions.timeutil import tick_after
from shoptrail.operators.quality import cleaned_match


def topic_totals(records: DataFrame) -> DataFrame:
    """Running total of records per topic."""
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))


def _label_value(c):
    # Exposition format escapes backslash, double quote and line feed.
    escaped = F.regexp_replace(c, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, '"', '\\\\"')
    return F.regexp_replace(escaped, "\n", r"\\n")


def metric_lines(totals: DataFrame, name: str = METRIC_NAME, help_text: str = METRIC_HELP) -> DataFrame:
    """Exposition text of the totals: help and type headers, then one
    ``name{topic="T"} N.0`` line per topic, one row per line."""
    spark = totals.sparkSession
    headers = spark.createDataFrame(
        [(f"# HELP {name} {help_text}",), (f"# TYPE {name} counter",)], "line string"
    )
    samples = totals.select(
        F.format_string(f'{name}{{topic="%s"}} %d.0', _label_value(F.col("topic")), F.col("total")).alias("line")
    )
    return headers.unionByName(samples)


def topic_samples(records: DataFrame, seconds: int = SCRAPE_SECONDS) -> DataFrame:
    """Each topic's cumulative total at the ticks where it changed.

    A record published in ``[t - seconds, t)`` first counts at tick ``t``.
    Counts per tick are a partial aggregate; the running sum then runs per
    topic over one row per active tick, bounded by the time span.
    """
    per_tick = records.groupBy("topic", tick_after("timestamp", seconds).alias("sample_time")).agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy("topic").orderBy("sample_time").rowsBetween(Window.unboundedPreceding, 0)
    return per_tick.select("topic", "sample_time", F.sum("n").over(running).cast("bigint").alias("total"))


def topic_samples_filled(records: DataFrame, seconds: int = SCRAPE_SECONDS) -> DataFrame:
    """Each topic's cumulative total at every tick from its first sample up
    to the first tick after the newest record; idle ticks repeat the last
    total."""
    samples = topic_samples(records, seconds)
    # The tick after the newest record is the greatest sample tick of any
    # topic; it is spread over the (one row per topic) span table.
    spans = samples.groupBy("topic").agg(
        F.min("sample_time").alias("first_tick"), F.max("sample_time").alias("topic_last")
    ).withColumn("last_tick", F.max("topic_last").over(Window.partitionBy()))
    ticks = spans.select(
        "topic",
        F.explode(
            F.sequence("first_tick", "last_tick", F.make_dt_interval(secs=F.lit(seconds)))
        ).alias("sample_time"),
    )
    fill = Window.partitionBy("topic").orderBy("sample_time").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ticks.join(samples, ["topic", "sample_time"], "left")
        .select("topic", "sample_time", F.last("total", ignorenulls=True).over(fill).alias("total"))
    )


SERIES = ["metric", "job", "instance", "topic"]


def clean_samples(samples: DataFrame) -> DataFrame:
    """One sample per series and time, stale markers (NaN) dropped. Labels
    are kept exactly; a null topic is a label value of its own."""
    return samples.filter(~F.isnan("value")).dropDuplicates([*SERIES, "sample_time"])


def _counter_steps(clean: DataFrame, metric: str) -> DataFrame:
    w = Window.partitionBy("job", "instance", "topic").orderBy("sample_time")
    return clean.filter(F.col("metric") == metric).select(
        "job", "instance", "topic", "sample_time", "value",
        F.lag("value").over(w).alias("previous"),
    )


def counter_increase(clean: DataFrame, metric: str = METRIC_NAME) -> DataFrame:
    """Hourly increase of each counter series, counting across restarts: a
    drop means the counter restarted from zero, so the new value is the
    increase."""
    steps = _counter_steps(clean, metric).filter(F.col("previous").isNotNull())
    contribution = F.when(F.col("value") >= F.col("previous"), F.col("value") - F.col("previous")).otherwise(
        F.col("value")
    )
    return steps.groupBy("instance", "topic", F.date_trunc("hour", "sample_time").alias("hour_start")).agg(
        F.sum(contribution).alias("increase")
    )


def counter_resets(clean: DataFrame, metric: str = METRIC_NAME) -> DataFrame:
    """Samples where a counter falls below its previous value."""
    return (
        _counter_steps(clean, metric)
        .filter(F.col("value") < F.col("previous"))
        .select(
            "instance", "topic",
            F.col("sample_time").alias("reset_time"),
            F.col("previous").alias("value_before"),
            F.col("value").alias("value_after"),
        )
    )


def _up_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("metric") == "up").dropDuplicates([*SERIES, "sample_time"])


def scrape_gaps(samples: DataFrame) -> DataFrame:
    """Maximal runs of failed scrapes per exporter, with the time of the
    next successful scrape (null if the run reaches the last sample)."""
    w = Window.partitionBy("instance").orderBy("sample_time")
    marked = _up_samples(samples).select(
        "instance", "sample_time", "value",
        F.sum(F.when(F.col("value") != 0, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.lead("sample_time").over(w).alias("next_time"),
        F.lead("value").over(w).alias("next_value"),
    )
    return (
        marked.filter(F.col("value") == 0)
        .groupBy("instance", "run")
        .agg(
            F.min("sample_time").alias("gap_start"),
            F.max(F.when(F.col("next_value") == 1, F.col("next_time"))).alias("gap_end"),
            F.count(F.lit(1)).alias("failed_scrapes"),
        )
        .select("instance", "gap_start", "gap_end", "failed_scrapes")
    )


def up_ratio(samples: DataFrame) -> DataFrame:
    """Scrape success ratio per exporter and hour."""
    return (
        _up_samples(samples)
        .groupBy("instance", F.date_trunc("hour", "sample_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("scrapes"), F.count(F.when(F.col("value") == 1, 1)).alias("successes"))
        .withColumn("up_ratio", F.col("successes") / F.col("scrapes"))
    )


def label_check(samples: DataFrame, catalog_topics: list[str], metric: str = METRIC_NAME) -> DataFrame:
    """Counter series whose topic label is not a catalog topic, with the
    topic it matches after trimming and lower-casing, if any."""
    return (
        samples.filter(F.col("metric") == metric)
        .dropDuplicates([*SERIES, "sample_time"])
        .filter(F.col("topic").isNull() | ~F.col("topic").isin(catalog_topics))
        .groupBy("instance", "topic")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.min("sample_time").alias("first_seen"),
            F.max("sample_time").alias("last_seen"),
        )
        .withColumn("cleaned_match", cleaned_match(F.col("topic"), catalog_topics))
    )


# DuckDB statements of the counter and sample reports.
TOPIC_SAMPLES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
           WHERE topic IN (SELECT topic FROM topic_catalog WHERE kind = 'shopping')),
t AS (SELECT topic, make_timestamp((epoch_us("timestamp") // 15000000 + 1) * 15000000) AS sample_time, count(*) AS n
      FROM r GROUP BY ALL)
SELECT topic, sample_time,
       CAST(sum(n) OVER (PARTITION BY topic ORDER BY sample_time) AS BIGINT) AS total
FROM t
"""

TOPIC_METRIC_LINES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
           WHERE topic IN (SELECT topic FROM topic_catalog WHERE kind = 'shopping'))
SELECT '# HELP shopping_events_total Total shopping events processed' AS line
UNION ALL SELECT '# TYPE shopping_events_total counter'
UNION ALL SELECT 'shopping_events_total{topic="' || topic || '"} ' || CAST(count(*) AS VARCHAR) || '.0'
FROM r GROUP BY topic
"""

METRIC_SAMPLE_CLEANING_SQL = """
SELECT DISTINCT ON (metric, job, instance, topic, sample_time)
       metric, job, instance, topic, sample_time, value
FROM metric_samples WHERE lower(CAST(value AS VARCHAR)) <> 'nan'
"""

COUNTER_INCREASE_SQL = """
WITH c AS (""" + METRIC_SAMPLE_CLEANING_SQL + """),
s AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, topic ORDER BY sample_time) AS previous
      FROM c WHERE metric = 'shopping_events_total')
SELECT instance, topic, date_trunc('hour', sample_time) AS hour_start,
       sum(CASE WHEN value >= previous THEN value - previous ELSE value END) AS increase
FROM s WHERE previous IS NOT NULL GROUP BY ALL
"""

COUNTER_RESETS_SQL = """
WITH c AS (""" + METRIC_SAMPLE_CLEANING_SQL + """),
s AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, topic ORDER BY sample_time) AS previous
      FROM c WHERE metric = 'shopping_events_total')
SELECT instance, topic, sample_time AS reset_time, previous AS value_before, value AS value_after
FROM s WHERE value < previous
"""

SCRAPE_GAPS_SQL = """
WITH u AS (SELECT DISTINCT ON (metric, job, instance, topic, sample_time) instance, sample_time, value
           FROM metric_samples WHERE metric = 'up'),
m AS (SELECT *, sum(CASE WHEN value <> 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY instance ORDER BY sample_time ROWS UNBOUNDED PRECEDING) AS run,
             lead(sample_time) OVER (PARTITION BY instance ORDER BY sample_time) AS next_time,
             lead(value) OVER (PARTITION BY instance ORDER BY sample_time) AS next_value
      FROM u)
SELECT instance, min(sample_time) AS gap_start,
       max(CASE WHEN next_value = 1 THEN next_time END) AS gap_end,
       count(*) AS failed_scrapes
FROM m WHERE value = 0 GROUP BY instance, run
"""

UP_RATIO_SQL = """
WITH u AS (SELECT DISTINCT ON (metric, job, instance, topic, sample_time) * FROM metric_samples WHERE metric = 'up')
SELECT instance, date_trunc('hour', sample_time) AS hour_start, count(*) AS scrapes,
       count(*) FILTER (WHERE value = 1) AS successes,
       count(*) FILTER (WHERE value = 1) / count(*) AS up_ratio
FROM u GROUP BY ALL
"""


LABEL_CHECK_SQL = """
WITH s AS (SELECT DISTINCT ON (metric, job, instance, topic, sample_time) * FROM metric_samples
           WHERE metric = 'shopping_events_total'),
b AS (SELECT * FROM s WHERE topic IS NULL OR topic NOT IN (SELECT topic FROM topic_catalog))
SELECT instance, topic, count(*) AS sample_count, min(sample_time) AS first_seen, max(sample_time) AS last_seen,
       (SELECT min(c.topic) FROM topic_catalog c WHERE lower(c.topic) = lower(trim(b.topic))) AS cleaned_match
FROM b GROUP BY instance, topic
"""


def counter_record_reconcile(clean: DataFrame, records: DataFrame, metric: str = METRIC_NAME) -> DataFrame:
    """Per topic and hour, the scraped counter increase (summed over
    exporters) beside the records published in that hour, to find exporters
    that miss or double count. Hours present on either side are listed; the
    other side is 0 there."""
    scraped = (
        counter_increase(clean, metric)
        .groupBy("topic", "hour_start")
        .agg(F.sum("increase").alias("counter_increase"))
    )
    published = records.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("record_count")
    )
    return (
        scraped.join(published, ["topic", "hour_start"], "full_outer")
        .select(
            "topic",
            "hour_start",
            F.coalesce("counter_increase", F.lit(0.0)).alias("counter_increase"),
            F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
        )
        .withColumn("difference", F.col("counter_increase") - F.col("record_count"))
    )

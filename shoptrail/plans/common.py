"""Loading the stored tables the reports and jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.config import use_utc
from shoptrail.operators.events import distinct_records, shopping_events
from shoptrail.sources.tables import read_table
from shoptrail.sources.topics import catalog_topics, on_topics


def records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "topic_records")


def shopping_topics(spark: SparkSession, base: str) -> list[str]:
    return catalog_topics(read_table(spark, base, "topic_catalog"))


def distinct_all(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records of every topic."""
    return distinct_records(records(spark, base))


def shopping_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of the catalog's shopping topics, repeats included."""
    return on_topics(records(spark, base), shopping_topics(spark, base))


def distinct_shopping(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records of the catalog's shopping topics, unparsed."""
    return distinct_records(on_topics(records(spark, base), shopping_topics(spark, base)))


def events(spark: SparkSession, base: str, fields: list[str] | None = None) -> DataFrame:
    """Distinct shopping records, parsed (all event fields or the named ones)."""
    return shopping_events(records(spark, base), shopping_topics(spark, base), fields=fields)

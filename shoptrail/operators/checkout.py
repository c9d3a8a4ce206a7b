"""Chance of a checkout, judged at a session's first cart add."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.visits import CART_TOPIC, CHECKOUT_TOPIC, SEARCH_TOPIC, SESSION_KEY

FEATURES = ["signed_in", "events", "searches", "products", "minutes"]


def cart_cases(visits: DataFrame) -> DataFrame:
    """Sessions with a cart add: what happened up to the first one, and
    whether a checkout followed."""
    place = F.struct("event_time", "event_id")
    added = F.min(F.when(F.col("topic") == CART_TOPIC, place))
    left = F.max(F.when(F.col("topic") == CHECKOUT_TOPIC, place))
    cases = visits.groupBy(*SESSION_KEY).agg(added.alias("added"), left.alias("left")).filter(F.col("added").isNotNull())
    cases = cases.select(*SESSION_KEY, "added", F.coalesce(F.col("left") > F.col("added"), F.lit(False)).alias("checked_out"))
    minutes = (F.unix_micros(F.max("event_time")) - F.unix_micros("session_start")) / 60e6
    return (
        visits.join(cases, SESSION_KEY).filter(place <= F.col("added"))
        .groupBy(*SESSION_KEY, "checked_out")
        .agg(
            F.max(F.col("user_id").isNotNull().cast("double")).alias("signed_in"),
            F.log1p(F.count(F.lit(1))).alias("events"),
            F.log1p(F.count_if(F.col("topic") == SEARCH_TOPIC)).alias("searches"),
            F.log1p(F.count("product_id")).alias("products"),
            F.log1p(minutes).alias("minutes"),
        )
    )


def checkout_chances(cases: DataFrame, train_before: str) -> DataFrame:
    """Learn from the cases that started before a time and score the others.

    Without any case to learn from, every chance is one half.
    """
    early = F.col("session_start") < F.lit(train_before).cast("timestamp")
    known, later = cases.filter(early), cases.filter(~early)
    if known.isEmpty():
        return later.select(*SESSION_KEY, "checked_out", F.lit(0.5).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(
        vectors.transform(known.withColumn("label", F.col("checked_out").cast("double")))
    )
    score = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return later.select(*SESSION_KEY, "checked_out", (1 / (1 + F.exp(-score))).alias("probability"))

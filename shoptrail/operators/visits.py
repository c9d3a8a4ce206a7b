"""Visitor events: sessions, repeated actions, funnels, carts and audience.

A session is a visitor's run of events without a pause of more than
``PAUSE_SECONDS``. Events that fall in one span of that length can't be
split by a pause, so pauses are looked for between spans only: a visitor
with a large part of all events is summed up per span, never sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.config import checkpointed
from shoptrail.functions.text import search_term
from shoptrail.operators.graph import components

PAUSE_SECONDS = 30 * 60
REPEAT_SECONDS = 10
SEARCH_TOPIC, CART_TOPIC, CHECKOUT_TOPIC = "product_searched", "added_to_cart", "checking_out"
FUNNEL_TOPICS = (SEARCH_TOPIC, "product_clicked", CART_TOPIC, "cart_viewed", CHECKOUT_TOPIC)
SESSION_KEY = ["visitor_id", "session_start"]


def _span(seconds: int) -> Column:
    return F.floor(F.unix_micros("event_time") / F.lit(seconds * 1_000_000))


def _place() -> Column:
    """An event's place in its visitor's order."""
    return F.struct("event_time", "event_id")


def known_visitor_events(events: DataFrame) -> DataFrame:
    """Distinct events that name a visitor. Rows with one ``event_id`` are copies."""
    return events.filter(F.col("visitor_id").isNotNull()).dropDuplicates(["event_id"])


def session_events(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Distinct events of known visitors with the ``session_start`` of their session."""
    rows = known_visitor_events(events).withColumn("span", _span(pause_seconds))
    spans = rows.groupBy("visitor_id", "span").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    order = Window.partitionBy("visitor_id").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = F.when(pause.isNull() | (pause > pause_seconds * 1_000_000), F.col("first"))
    starts = spans.withColumn("opens", opens).select(
        "visitor_id", "span", F.last("opens", ignorenulls=True).over(order).alias("session_start")
    )
    return rows.join(starts, ["visitor_id", "span"]).drop("span")


def sessions(visits: DataFrame) -> DataFrame:
    """One row per session of ``session_events``. ``user_id`` is the last one
    that the visitor was signed in as."""
    user = F.when(F.col("user_id").isNotNull(), F.struct("event_time", "event_id", "user_id"))
    return visits.groupBy(*SESSION_KEY).agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.max(user)["user_id"].alias("user_id"),
        F.coalesce(F.bool_or(F.col("topic") == CHECKOUT_TOPIC), F.lit(False)).alias("checked_out"),
    )


def purchase_funnel(visits: DataFrame, topics: tuple[str, ...] = FUNNEL_TOPICS) -> DataFrame:
    """Per day and stage, the sessions that have an event on each topic up to
    the stage's, one after the other.

    Each stage keeps one row per session, its earliest possible place, and
    the next stage looks for an event after it. A long session is never
    sorted.
    """
    day = F.to_date("session_start").alias("day")
    days = checkpointed(visits.select(*SESSION_KEY).distinct().groupBy(day).agg(F.count(F.lit(1)).alias("sessions")))
    reached, counts = None, None
    for stage, topic in enumerate(topics, 1):
        found = visits.filter(F.col("topic") == topic).select(*SESSION_KEY, _place().alias("place"))
        if reached is not None:
            found = found.join(reached, SESSION_KEY).filter(F.col("place") > F.col("after"))
        reached = checkpointed(found.groupBy(*SESSION_KEY).agg(F.min("place").alias("after")))
        count = reached.groupBy(day).agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(stage))
        counts = count if counts is None else counts.unionByName(count)
    stages = F.explode(F.sequence(F.lit(1), F.lit(len(topics)))).alias("stage")
    before = F.coalesce(F.lag("session_count").over(Window.partitionBy("day").orderBy("stage")), "sessions")
    return (
        days.select("day", "sessions", stages)
        .join(counts, ["day", "stage"], "left")
        .withColumn("session_count", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("conversion", F.try_divide("session_count", before))
        .select("day", "stage", F.array(*map(F.lit, topics))[F.col("stage") - 1].alias("topic"), "session_count", "conversion")
    )


def products_carted_together(visits: DataFrame) -> DataFrame:
    """Pairs of products put in the cart in one session. ``lift`` is how much
    more often they meet than if carts were filled by chance."""
    carted = visits.filter((F.col("topic") == CART_TOPIC) & F.col("product_id").isNotNull())
    baskets = checkpointed(carted.select(*SESSION_KEY, "product_id").distinct())
    total = baskets.select(*SESSION_KEY).distinct().count()
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, SESSION_KEY).filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("basket_count"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("basket_count") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "basket_count", lift.alias("lift"))


def distinct_actions(events: DataFrame, within_seconds: int = REPEAT_SECONDS) -> DataFrame:
    """Events that don't repeat the same visitor's same action, product and
    value within ``within_seconds`` of the one before, on whatever topic.

    Events are compared per time span, with those of the span before as
    context, so one busy group is spread over its spans. Events without a
    visitor are all kept.
    """
    span = max(600, within_seconds)
    shift = F.explode(F.when(F.col("visitor_id").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    rows = events.dropDuplicates(["event_id"]).select("*", shift.alias("shift"))
    late_in_span = F.pmod(F.unix_micros("event_time"), F.lit(span * 1_000_000)) >= (span - within_seconds) * 1_000_000
    rows = rows.filter((F.col("shift") == 0) | late_in_span).withColumn("span", _span(span) + F.col("shift"))
    alone = F.when(F.col("visitor_id").isNull(), F.col("event_id"))
    order = Window.partitionBy("visitor_id", "action_type", "product_id", "value", "span", alone).orderBy("event_time", "event_id")
    pause = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(order))
    first = pause.isNull() | (pause > within_seconds * 1_000_000)
    return rows.withColumn("first", first).filter(F.col("first") & (F.col("shift") == 0)).select(*events.columns)


def search_to_cart(events: DataFrame, within_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Searches per term, and the cart adds that came from them.

    An add belongs to its visitor's latest search, if that is recent enough;
    such a search is in the add's own time span or the one before.
    """
    search = (F.col("topic") == SEARCH_TOPIC) & F.col("value").isNotNull()
    shift = F.explode(F.when(search, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("shift")
    rows = (
        known_visitor_events(events.filter(search | (F.col("topic") == CART_TOPIC)))
        .select("visitor_id", "event_time", "event_id", F.when(search, F.col("value")).alias("text"), search.alias("search"), shift)
        .withColumn("span", _span(within_seconds) + F.col("shift"))
    )
    order = Window.partitionBy("visitor_id", "span").orderBy("event_time", "event_id")
    latest = F.last(F.when(F.col("search"), F.struct("event_time", "event_id", "text")), ignorenulls=True).over(order)
    recent = F.unix_micros("event_time") - F.unix_micros("latest.event_time") <= within_seconds * 1_000_000
    per_search = (
        rows.withColumn("latest", latest).filter((F.col("shift") == 0) & recent)
        .groupBy(F.col("latest.event_id").alias("id"), F.col("latest.text").alias("text"))
        .agg(F.count_if(~F.col("search")).alias("adds"))
    )
    per_text = per_search.groupBy("text").agg(
        F.count(F.lit(1)).alias("searches"), F.sum("adds").alias("adds"), F.count_if(F.col("adds") > 0).alias("converted")
    )
    return (
        per_text.withColumn("term", search_term("text")).groupBy("term")
        .agg(F.sum("searches").alias("search_count"), F.sum("adds").alias("cart_adds"), F.sum("converted").alias("converted_count"))
        .withColumn("conversion", F.col("converted_count") / F.col("search_count"))
    )


def active_visitors(events: DataFrame) -> DataFrame:
    """Visitors per day, new ones, and those of the last 7 and 28 days, all exact.

    A visitor enters a 7-day count on a day of activity and leaves it 7 days
    later, or at the next active day, where the visitor enters again. Sums of
    entries and exits give every count without comparing days.
    """
    days = events.filter(F.col("visitor_id").isNotNull()).select("visitor_id", F.to_date("event_time").alias("day")).distinct()
    order = Window.partitionBy("visitor_id").orderBy("day")
    days = days.select("day", F.lag("day").over(order).alias("before"), F.lead("day").over(order).alias("next"))

    def change(day: Column, here: int, new: Column | int, week: int, month: int) -> Column:
        values = {"here": here, "new": new, "week": week, "month": month}
        return F.struct(day.alias("day"), *(
            (v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in values.items()
        ))

    changes = F.array(
        change(F.col("day"), 1, F.col("before").isNull(), 1, 1),
        change(F.least(F.date_add("day", 7), "next"), 0, 0, -1, 0),
        change(F.least(F.date_add("day", 28), "next"), 0, 0, 0, -1),
    )
    sums = days.select(F.inline(changes)).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("here", "new", "week", "month")))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        "day", F.col("here").alias("day_visitors"), F.col("new").alias("new_visitors"),
        F.sum("week").over(upto).alias("week_visitors"), F.sum("month").over(upto).alias("month_visitors"),
    ).filter(F.col("day_visitors") > 0)


def visitor_retention(events: DataFrame) -> DataFrame:
    """Share of each week's new visitors who are active in each later week."""
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week")
    weeks = events.filter(F.col("visitor_id").isNotNull()).select("visitor_id", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("visitor_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    size = F.first("visitor_count").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return (
        weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", later)
        .agg(F.count(F.lit(1)).alias("visitor_count"))
        .withColumn("retention", F.col("visitor_count") / size)
    )


def visitor_people(events: DataFrame) -> DataFrame:
    """Each visitor with the least visitor that a chain of shared sign-ins leads to."""
    visitors = checkpointed(events.filter(F.col("visitor_id").isNotNull()).select("visitor_id", "user_id").distinct())
    signed_in = visitors.filter(F.col("user_id").isNotNull())
    least = signed_in.groupBy("user_id").agg(F.min("visitor_id").alias("b"))
    links = signed_in.join(least, "user_id").select(F.col("visitor_id").alias("a"), "b")
    return (
        visitors.select("visitor_id").distinct()
        .join(components(links).withColumnRenamed("id", "visitor_id"), "visitor_id", "left")
        .select("visitor_id", F.coalesce("component", "visitor_id").alias("person_id"))
    )

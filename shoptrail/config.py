"""Vocabularies, defaults and session helpers shared by every module."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The nine shopping topics the clickstream publishes to, in publish-script order.
SHOPPING_TOPICS = (
    "page_loaded",
    "product_searched",
    "product_clicked",
    "warranty_selected",
    "added_to_cart",
    "product_availability",
    "product_variant_selected",
    "cart_viewed",
    "checking_out",
)

# The five known action types.
ACTIONS = ("click", "search", "add_to_cart", "purchase", "product_unavailable")

# Echo pairs: a message on the first topic repeats one on the second.
ECHO_TOPICS = (
    ("product_availability", "added_to_cart"),
    ("product_variant_selected", "page_loaded"),
)

WINDOW = "1 minute"
WATERMARK_DELAY = "1 minute"
SCRAPE_SECONDS = 15
METRIC_NAME = "shopping_events_total"
METRIC_HELP = "Total shopping events processed"

# Catalogs are metadata; a topic list larger than this is not a catalog and
# is refused rather than collected to the driver.
MAX_CATALOG_TOPICS = 10_000


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone: days, hours and minutes are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder of its own; on a
    cluster the setting is required, since checkpoints must survive the
    loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs keep checkpoints and outputs on shared storage"
            )
        root = tempfile.mkdtemp(prefix="shoptrail-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back, so
    that later steps don't repeat the work."""
    context = rows.sparkSession.sparkContext
    root = checkpoint_root(rows.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return rows.checkpoint()

"""Reading the text tables, and a shared place to cut long plans."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that `spark.checkpoint.dir` names.

    Only a session without one, such as a test's, gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """`rows` written to the shared checkpoint folder and read back."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """`rows` written as Parquet to a new folder in the shared checkpoint folder, and read back."""
    spark = rows.sparkSession
    folder = f"{checkpoint_folder(spark)}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.parquet(folder)

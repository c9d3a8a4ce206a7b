"""Streaming jobs over record tables in each layout that Spark writes."""

import os

import pytest

from shoptrail.plans import jobs



@pytest.mark.parametrize("layout", ["parts", "by_topic"])
def test_window_job_reads_folder_tables(spark, small, tmp_path, layout):
    records = spark.read.parquet(os.path.join(small, "topic_records.parquet")).repartition(4)
    writer = records.write.partitionBy("topic") if layout == "by_topic" else records.write
    writer.parquet(str(tmp_path / "topic_records.parquet"))
    for name in ("topic_catalog", "action_catalog"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.action_window_job(spark, str(tmp_path))
    assert found.count() == jobs.action_window_job(spark, small).count() > 0

"""Plan shape: filters and columns reach the scan, parsing reads only the
fields a report uses, and no report pairs rows all-to-all."""

import re

import pytest

from shoptrail.plans import reports

REPORTS = [
    name for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__
]


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_window_count_scan_is_pruned_and_filtered(spark, small):
    plan = formatted(reports.action_window_counts(spark, small))
    assert "PushedFilters: [In(topic, [added_to_cart" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<topic:string,partition:int,offset:bigint,value:binary>"]
    fields = re.findall(r"StructField\((\w+),", plan.split("from_json(", 1)[1].split("(mode", 1)[0])
    assert fields == ["items", "shopping_timestamp", "action_type", "end"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_all_pairs_join(spark, small, name):
    df = getattr(reports, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan

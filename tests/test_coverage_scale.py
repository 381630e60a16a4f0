"""Test that exact coverage of large event tables is computed in partitions of bounded size."""

import re

from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan
from wardlens import cluster
from wardlens.operators.profile import coverage


def test_distinct_count_partitions_scale_with_event_count(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_TASK_ROWS", 100, raising=False)
    events_df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) as item",
        "nullif(id % 101, 0) as patient",
        "string(nullif(id % 7, 0)) as visit",
        "double(nullif(id % 5, 0)) as value",
    )
    actual_df = coverage(
        events_df, ["item"], "value", {"patients": "patient", "visits": "visit"}
    )
    partition_counts = re.findall(
        r"hashpartitioning\(item.*, (\d+)\)", physical_plan(actual_df)
    )
    assert max(map(int, partition_counts)) >= 30
    expected_df = events_df.groupBy("item").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.count_distinct("patient").alias("patients"),
        F.count_distinct("visit").alias("visits"),
    )
    assert_same_rows(actual_df, expected_df)

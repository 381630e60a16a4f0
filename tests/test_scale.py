"""Test cluster requirements: skew handling, column pruning, filter pushdown and shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import time_at, physical_plan
from wardlens.cluster import (
    broadcast_if_small,
    materialize_summary,
    new_scratch_path,
    get_shared_folder,
)
from wardlens.errors import StudyError
from wardlens.operators.episodes import (
    attach_outcome,
    join_prior_episodes,
    first_episode,
)
from wardlens.operators.events import join_events_in_window, summarize_events
from wardlens.operators.relational import join_many_to_many
from wardlens.queries import features
from wardlens.sources.files import Location

ROWS, KEYS = 30_000, 1000
# Disable automatic broadcast joins and lower the AQE thresholds so small test data behaves like a large table.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame with a third of its rows on one key, with Spark configured to treat it as large."""
    original_conf = {name: spark.conf.get(name) for name in SCALED_DOWN_SETTINGS}
    for name, value in SCALED_DOWN_SETTINGS.items():
        spark.conf.set(name, value)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % KEYS)
    timestamp = F.lit(time_at(0)).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col("id") / 10
    )
    yield spark.range(ROWS, numPartitions=8).select(
        "id", key.alias("key"), timestamp.alias("time")
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_first_episodes(df):
    return first_episode(df, "key", "time", "id").selectExpr("key", "time as start")


def collect_split(df):
    rows = df.collect()
    assert "skew=true" in physical_plan(df)
    return rows


def test_join_events_in_window_uses_skew_join(hot):
    events_df = join_events_in_window(
        hot, get_first_episodes(hot), ["key"], "time", "start", hours=6
    )
    assert (
        sum(
            row["count"]
            for row in collect_split(summarize_events(events_df, ["key"], "id"))
        )
        == ROWS
    )


def test_join_prior_episodes_uses_skew_join(hot):
    latest_df = hot.groupBy("key").agg(F.max("time").alias("latest"))
    prior_counts_df = (
        join_prior_episodes(latest_df, hot, "key", "latest", "time")
        .groupBy("key")
        .count()
    )
    assert sum(row["count"] for row in collect_split(prior_counts_df)) == ROWS - KEYS


def test_attach_outcome_with_repeats_uses_skew_join(hot):
    assert (
        len(
            collect_split(
                attach_outcome(
                    get_first_episodes(hot), hot, ["key"], "time", "label", repeats=True
                )
            )
        )
        == ROWS
    )


def test_many_to_many_join_salts_keys_with_high_fanout(spark):
    left_df = spark.range(420).selectExpr("id as a", "if(id < 400, 0, id % 10) as key")
    right_df = spark.range(320).selectExpr(
        "id as b", "if(id < 100, 0, if(id < 300, 1, id % 10)) as key"
    )
    joined_df = join_many_to_many(
        left_df, right_df, ["key"], task_pairs=300
    ).withColumn("task", F.spark_partition_id())
    rows = joined_df.toPandas()
    assert sorted(zip(rows.key, rows.a, rows.b)) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert rows.task.value_counts(normalize=True).max() < 0.3


def test_feature_matrix_scans_each_event_table_once_and_runs_in_jvm(spark, tiny_dir):
    plan = physical_plan(features.feature_matrix(spark, tiny_dir))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "valuenum" in line
    ]
    assert len(scans) == 2
    assert all(
        "In(itemid" in scan and "storetime" not in scan and "comments" not in scan
        for scan in scans
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop", "SortAggregate")
    )


def test_summary_over_row_limit_stays_distributed_without_truncation(spark):
    assert "LocalTableScan" in physical_plan(
        materialize_summary(spark.range(10), max_rows=10)
    )
    large_df = materialize_summary(spark.range(11), max_rows=10)
    assert "LocalTableScan" not in physical_plan(large_df) and large_df.count() == 11


def test_broadcast_if_small_respects_row_limit(hot, spark):
    for n_rows, expected in ((10, True), (11, False)):
        assert (
            "Broadcast"
            in physical_plan(
                hot.join(broadcast_if_small(spark.range(n_rows), 10), "id")
            )
        ) == expected


def test_delete_on_exit_applies_to_scratch_dir_but_not_existing_dir(spark, tmp_path):
    scratch = Location(spark, Path(new_scratch_path(spark, "any")).parent)
    existing = Location(spark, tmp_path)
    existing.create_temporary()
    assert not existing._fs.cancelDeleteOnExit(existing._hadoop_path)
    assert scratch._fs.cancelDeleteOnExit(
        scratch._hadoop_path
    ) and scratch._fs.deleteOnExit(scratch._hadoop_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(StudyError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session({}))

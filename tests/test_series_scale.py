"""Test that hourly series partitions stay bounded in size for a large cohort."""

from pyspark.sql import functions as F

from tests.support import time_at, make_df
from wardlens import cluster
from wardlens.plans.series import hourly_series
from wardlens.sources.schemas import CHARTEVENTS, LABEVENTS


def test_hourly_series_limits_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_TASK_ROWS", 5000, raising=False)
    # These stays and lab results are synthetic test data.
    stays = [
        dict(subject_id=i, hadm_id=i, stay_id=i, intime=time_at(0)) for i in range(1000)
    ]
    cohort_df = make_df(
        spark,
        "subject_id bigint, hadm_id bigint, stay_id bigint, intime timestamp_ntz",
        stays,
    )
    labs = [
        stay | dict(row_seq=i, itemid=51006, charttime=time_at(2), valuenum=7.0)
        for i, stay in enumerate(stays)
    ]
    series_df = hourly_series(
        make_df(spark, CHARTEVENTS.ddl, []),
        make_df(spark, LABEVENTS.ddl, labs),
        cohort_df,
    )
    rows = series_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert (
        len(rows) == 138_000
        and rows.n_values.sum() == 1000
        and rows.latest_value.count() == 4000
    )
    assert rows.task.value_counts().max() < 2 * 5000

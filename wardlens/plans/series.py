"""Resample each stay's irregular early measurements into an hourly time series for temporal models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.cluster import estimate_num_tasks
from wardlens.functions.times import hours_between, time_sort_key
from wardlens.operators.concepts import concept_names, map_concepts
from wardlens.operators.relational import union_by_name
from wardlens.plans.features import labs_in_window, vitals_in_window
from wardlens.plans.study import CORRECTED, STAY, STAY_KEYS, Study


def hourly_series(
    chart_events: DataFrame,
    lab_events: DataFrame,
    cohort: DataFrame,
    study: Study = CORRECTED,
) -> DataFrame:
    """Return one row per stay, ``measurement`` and ``hour_no`` in the observation window.

    The last hour includes the window's end. ``n_values`` and ``mean_value`` summarize each hour's finite values.
    ``latest_value`` is forward-filled in ``charttime``, then ``row_seq`` order, and ``hours_since`` is its age at the
    end of the hour. ``cohort`` is read several times, so pass a materialized DataFrame.
    """
    stays = cohort.select(*STAY_KEYS, "intime")
    last_hour = math.ceil(study.window_hours) - 1
    event_dfs = vitals_in_window(chart_events, stays, study), labs_in_window(
        map_concepts(lab_events, study.lab_items), stays, study
    )
    elapsed_hours = hours_between("intime", "charttime").alias("hours")
    sort_key = time_sort_key("charttime", "row_seq").alias("order")
    events = union_by_name(
        df.select(
            STAY,
            F.col("concept").alias("measurement"),
            "value",
            elapsed_hours,
            sort_key,
        )
        for df in event_dfs
    )
    bucket_keys = [STAY, "measurement", "hour_no"]
    hourly_stats = (
        events.dropna(subset="value")
        .withColumn("hour_no", F.least(F.floor("hours"), F.lit(last_hour)).cast("int"))
        .groupBy(bucket_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "order").alias("last_value"),
            F.max("hours").alias("last_hours"),
        )
    )
    measurement_names = concept_names(study.vital_items + study.lab_items)
    grid = stays.select(STAY, F.explode(F.lit(measurement_names)).alias("measurement"))
    grid = grid.withColumn("hour_no", F.explode(F.sequence(F.lit(0), F.lit(last_hour))))
    # Each stay has a fixed number of buckets, so one shuffle by stay covers both gap filling and the forward fill.
    num_partitions = estimate_num_tasks(
        stays.sparkSession, stays.count() * len(measurement_names) * (last_hour + 1)
    )
    buckets = (
        grid.unionByName(hourly_stats, allowMissingColumns=True)
        .repartition(num_partitions, STAY)
        .groupBy(bucket_keys)
    )
    dense_series = buckets.agg(
        *(
            F.max(name).alias(name)
            for name in hourly_stats.columns
            if name not in bucket_keys
        )
    )
    forward_fill_window = Window.partitionBy(STAY, "measurement").orderBy("hour_no")
    return dense_series.select(
        *bucket_keys,
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        "mean_value",
        F.last("last_value", ignorenulls=True)
        .over(forward_fill_window)
        .alias("latest_value"),
        (F.col("hour_no") + 1 - F.max("last_hours").over(forward_fill_window)).alias(
            "hours_since"
        ),
    )

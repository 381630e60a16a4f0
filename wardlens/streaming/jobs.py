"""Streaming jobs that update the study tables using the same transformations as the batch pipeline.

Readings can arrive weeks late and must not be dropped, so no job sets a watermark. Per-patient and per-stay
results therefore accumulate in the output table rather than a state store, which could never evict a key. Each job
resumes from the checkpoint in its ``out_dir``; for ``interval``, see :func:`wardlens.streaming.sinks.start`.
Static tables are bucketed by key once at startup, and each micro-batch reads only the buckets for its keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.models.linear import LinearModel
from wardlens.operators.events import merge_summaries, merge_trends
from wardlens.operators.metrics import CONFUSION_CELLS, threshold_metrics
from wardlens.operators.relational import join_many_to_many
from wardlens.plans.cohort import first_stays, with_mortality
from wardlens.plans.evaluation import DEATH_METRIC_NAMES, threshold_scores
from wardlens.plans.features import lab_trends, vital_summaries
from wardlens.plans.ingest import StayStore
from wardlens.plans.study import (
    ADMISSION,
    AS_PUBLISHED,
    CORRECTED,
    PATIENT,
    STAY,
    STAY_KEYS,
    Study,
)
from wardlens.streaming.lookup import BucketedLookup
from wardlens.streaming.sinks import (
    StreamingTable,
    accumulate_stream,
    append_stream,
    start,
    upsert_stream,
)

_MEASUREMENT_COLUMNS = ("itemid", "charttime", "valuenum")


def keep_cohort(
    stays: DataFrame,
    labels: DataFrame,
    out_dir: str,
    min_stay_hours: float = CORRECTED.min_stay_hours,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain each patient's full first-stay record from streamed ``stays``; a late-arriving earlier stay replaces it."""
    select_first_stays = partial(first_stays, study=CORRECTED)
    in_cohort = F.coalesce(F.col("los_hours") >= min_stay_hours, F.lit(False))
    death_lookup = BucketedLookup(labels.dropna(subset="deathtime"), PATIENT)

    def label_first_stays(batch_df: DataFrame) -> DataFrame:
        return with_mortality(
            select_first_stays(batch_df).withColumn("in_cohort", in_cohort),
            death_lookup.near(batch_df),
        )

    stream_df = stays.select(*STAY_KEYS, "intime", "outtime")
    cohort_table = accumulate_stream(
        stream_df, label_first_stays, select_first_stays, out_dir, interval
    )
    return cohort_table.showing(
        *STAY_KEYS, "intime", "los_hours", "in_cohort", "mortality"
    )


def keep_vital_summaries(
    chart: DataFrame,
    stays: DataFrame,
    out_dir: str,
    study: Study = AS_PUBLISHED,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain early vital sign statistics for each stay from a stream of ``chart`` events."""
    stay_lookup = _build_stay_lookup(stays)
    merge = partial(merge_summaries, keys=[STAY, "concept"])

    def summarize(batch_df: DataFrame) -> DataFrame:
        return vital_summaries(batch_df, stay_lookup.near(batch_df), study)

    return accumulate_stream(
        chart.select(*STAY_KEYS, *_MEASUREMENT_COLUMNS),
        summarize,
        merge,
        out_dir,
        interval,
    ).showing(
        STAY,
        "concept as vital",
        "count as n_values",
        "mean as mean_value",
        "min as min_value",
        "max as max_value",
        "std as std_value",
    )


def keep_lab_trends(
    labs: DataFrame,
    stays: DataFrame,
    out_dir: str,
    study: Study = AS_PUBLISHED,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain the first and latest early result per stay and item from a possibly out-of-order ``labs`` stream.

    A result joins to every stay in its admission whose window contains it, so admissions with many stays are salted.
    """
    stay_lookup = _build_stay_lookup(stays)
    merge = partial(merge_trends, keys=[STAY, "itemid"])

    def summarize(batch_df: DataFrame) -> DataFrame:
        return lab_trends(
            batch_df, stay_lookup.near(batch_df), study, join_many_to_many
        )

    trends_table = accumulate_stream(
        labs.select("row_seq", PATIENT, ADMISSION, *_MEASUREMENT_COLUMNS),
        summarize,
        merge,
        out_dir,
        interval,
    )
    return trends_table.showing(
        STAY, "itemid", "n_values", "start_value", "end_value", "delta"
    )


def score_arrivals(
    stays: DataFrame, model: LinearModel, out_dir: str, interval: str | None = None
) -> StreamingTable:
    """Append one risk score for each feature row in a stream of ``stays``."""
    return append_stream(
        model.score(stays, [STAY, "intime"]).drop("log_odds"), out_dir, interval
    )


def monitor_models(
    score_log: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain confusion matrix counts, precision and recall per model and calendar month from a streamed score log.

    This job uses a stateful aggregation because its state grows by only one row per model and month.
    """
    keys = ["model", "month_start"]
    scores_df = threshold_scores(score_log).withColumn(
        "month_start", F.trunc(F.col("scored_at").cast("date"), "month")
    )
    metrics_df = threshold_metrics(scores_df, keys).withColumnsRenamed(
        DEATH_METRIC_NAMES
    )
    output_df = metrics_df.select(
        *keys, *CONFUSION_CELLS, "death_precision", "death_recall"
    )
    return upsert_stream(output_df, keys, out_dir, interval)


def follow_stay_feed(
    feed: DataFrame, stays: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingTable:
    """Merge a stream of raw ``feed`` lines into a stored copy of ``stays``."""
    store = StayStore(feed.sparkSession, out_dir)
    store.load(stays)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(batch_df, f"stream batch {batch_id}")

    return StreamingTable(
        start(feed.writeStream.foreachBatch(merge_batch), out_dir, interval), store.read
    )


def _build_stay_lookup(stays: DataFrame) -> BucketedLookup:
    return BucketedLookup(stays.select(*STAY_KEYS, "intime").dropna(), PATIENT)

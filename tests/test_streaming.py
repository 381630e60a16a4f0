"""Check that streaming jobs match batch results regardless of arrival order, restarts and failures."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import NAN, assert_same_rows, time_at, make_df, physical_plan
from wardlens.cli import main
from wardlens.operators.events import summarize_events
from wardlens.plans.features import vitals_in_window, lab_trends
from wardlens.queries import cohort, evaluation, ingest, saved_models
from wardlens.sources import schemas
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.tables import read_stream, read_table
from wardlens.streaming import jobs
from wardlens.streaming.lookup import BucketedLookup


@pytest.fixture
def in_two_runs(spark, tiny_dir, tmp_path):
    """Return a runner that splits a table in two by row hash and streams each half in a separate job run."""

    def run_job(schema, job, *static_inputs):
        source_df = read_table(spark, tiny_dir, schema)
        landing_dir = f"{tmp_path}/landing"
        for predicate in (F.hash("*") < 0, F.hash("*") >= 0):
            source_df.filter(predicate).write.mode("append").parquet(landing_dir)
            result = job(
                read_stream(spark, landing_dir, schema),
                *static_inputs,
                f"{tmp_path}/out",
            ).result()
        return result

    return run_job


@pytest.fixture
def stays(spark, tiny_dir):
    return read_table(spark, tiny_dir, schemas.ICUSTAYS)


def test_cohort_matches_batch(spark, tiny_dir, in_two_runs):
    result = in_two_runs(
        schemas.ICUSTAYS,
        jobs.keep_cohort,
        read_table(spark, tiny_dir, schemas.LABEL_DEATH),
    )
    members = result.filter("in_cohort").drop("in_cohort")
    assert_same_rows(
        members,
        cohort.cohort_select_corrected(spark, tiny_dir).select(*members.columns),
    )


def test_vital_summaries_match_batch(spark, tiny_dir, stays, in_two_runs):
    result = in_two_runs(schemas.CHARTEVENTS, jobs.keep_vital_summaries, stays)
    readings = vitals_in_window(read_table(spark, tiny_dir, schemas.CHARTEVENTS), stays)
    expected = summarize_events(readings, ["stay_id", "concept"], "value")
    assert_same_rows(
        result,
        expected.select(
            "stay_id", "concept", "count", "mean", "min", "max", "std"
        ).toDF(*result.columns),
    )


def test_join_is_salted_for_admission_with_many_overlapping_stays(
    spark, tmp_path, monkeypatch
):
    id_exprs = ("1L as subject_id", "1L as hadm_id")
    start_time = "timestamp_ntz'2150-01-01 00:00:00'"
    overlapping_stays = spark.range(30).selectExpr(
        *id_exprs, "id as stay_id", f"{start_time} + id * interval 1 minute as intime"
    )
    lab_exprs = (
        "50912 as itemid",
        f"{start_time} + id * interval 1 minute as charttime",
        "double(id) as valuenum",
    )
    labs = spark.range(100).selectExpr("id as row_seq", *id_exprs, *lab_exprs)
    labs.write.parquet(f"{tmp_path}/landing")
    partition_counts = []
    salted_join = partial(jobs.join_many_to_many, task_pairs=100)

    def join_spy(left, right, keys):
        joined = salted_join(left, right, keys)
        partition_counts.append(
            joined.select(F.spark_partition_id()).distinct().count()
        )
        return joined

    monkeypatch.setattr(jobs, "join_many_to_many", join_spy)
    lab_stream = spark.readStream.schema(labs.schema).parquet(f"{tmp_path}/landing")
    trends = jobs.keep_lab_trends(
        lab_stream, overlapping_stays, f"{tmp_path}/out"
    ).result()
    assert sorted(trends.collect()) == [
        (stay_id, 50912, 100 - stay_id, stay_id, 99, 99 - stay_id)
        for stay_id in range(30)
    ]
    assert min(partition_counts) > 1


def test_lab_trends_match_batch(spark, tiny_dir, stays, in_two_runs):
    result = in_two_runs(schemas.LABEVENTS, jobs.keep_lab_trends, stays)
    assert_same_rows(
        result,
        lab_trends(read_table(spark, tiny_dir, schemas.LABEVENTS), stays).select(
            *result.columns
        ),
    )


def test_risk_scores_match_batch(spark, tiny_dir, in_two_runs):
    result = in_two_runs(
        schemas.REGISTRY_STAYS,
        jobs.score_arrivals,
        saved_models.load_linear_model(spark, tiny_dir),
    )
    assert_same_rows(
        result.drop("intime"),
        saved_models.linear_model_scoring(spark, tiny_dir).drop("log_odds"),
    )


def test_monitoring_matches_batch(spark, tiny_dir, in_two_runs):
    monthly_metrics = in_two_runs(schemas.RISK_SCORES, jobs.monitor_models)
    totals = monthly_metrics.groupBy("model").agg(
        *(F.sum(column).alias(column) for column in ("tn", "fp", "fn", "tp"))
    )
    assert_same_rows(
        totals,
        evaluation.confusion_counts(spark, tiny_dir)
        .filter("rule = 'inclusive'")
        .drop("rule"),
    )


def test_stay_feed_matches_batch(spark, tiny_dir, stays, in_two_runs):
    result = in_two_runs(schemas.STAY_FEED, jobs.follow_stay_feed, stays)
    assert_same_rows(result, ingest.stay_feed_upsert(spark, tiny_dir))


def test_lookup_prunes_static_table_partitions_for_small_batch(spark):
    lookup = BucketedLookup(
        spark.range(2000).selectExpr("id as subject_id"), "subject_id", bucket_rows=100
    )
    pruned_df = lookup.near(make_df(spark, "subject_id int", [(7,), (1234,)]))
    subject_ids = {row.subject_id for row in pruned_df.collect()}
    assert {7, 1234} <= subject_ids and len(subject_ids) < 300
    assert "PartitionFilters: [_bucket" in physical_plan(pruned_df)


def crash_after_the_first_upsert(monkeypatch, run_job):
    """Run a job and make it fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        run_job()


def test_monitoring_is_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    landing_dir = f"{tmp_path}/landing"
    make_df(
        spark, schemas.RISK_SCORES.ddl, [(1, "tool", time_at(0), 0.5, 1)]
    ).write.parquet(landing_dir)

    def run_job():
        return jobs.monitor_models(
            read_stream(spark, landing_dir, schemas.RISK_SCORES), f"{tmp_path}/out"
        ).result()

    crash_after_the_first_upsert(monkeypatch, run_job)
    assert [(row.month_start, row.tp) for row in run_job().collect()] == [
        (time_at(0).date(), 1)
    ]


def test_vital_summaries_are_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    landing_dir = f"{tmp_path}/landing"
    ids = {"subject_id": 1, "hadm_id": 1, "stay_id": 1}
    stay_df = make_df(spark, schemas.ICUSTAYS.ddl, [ids | {"intime": time_at(0)}])
    for i, value in enumerate([1e9 + 1, NAN, 1e9 + 3]):
        reading = ids | {
            "row_seq": i,
            "itemid": 220045,
            "charttime": time_at(i),
            "valuenum": value,
        }
        make_df(spark, schemas.CHARTEVENTS.ddl, [reading]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)

    def run_job():
        chart_stream = read_stream(
            spark, landing_dir, schemas.CHARTEVENTS, files_per_batch=1
        )
        return jobs.keep_vital_summaries(
            chart_stream, stay_df, f"{tmp_path}/out"
        ).result()

    crash_after_the_first_upsert(monkeypatch, run_job)
    assert list(map(tuple, run_job().collect())) == [
        (1, "heart_rate", 2, 1e9 + 2, 1e9 + 1, 1e9 + 3, 2**0.5)
    ]


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, tiny_dir, stays, tmp_path):
    stays.write.parquet(f"{tmp_path}/landing")
    KeyedTable(spark, f"{tmp_path}/out/table", DataFrame.distinct).upsert(stays, 7)
    stay_stream = read_stream(spark, f"{tmp_path}/landing", schemas.ICUSTAYS)
    with pytest.raises(StreamingQueryException, match="older than the table"):
        jobs.keep_cohort(
            stay_stream,
            read_table(spark, tiny_dir, schemas.LABEL_DEATH),
            f"{tmp_path}/out",
        ).result()


def test_stream_without_input_returns_empty_table(spark, tiny_dir, stays, tmp_path):
    (landing_dir := Path(tmp_path, "landing")).mkdir()
    path_args = [
        "--input",
        tiny_dir,
        "--landing",
        str(landing_dir),
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["stream", "monitoring", *path_args]) == 0
    monitoring = jobs.monitor_models(
        read_stream(spark, str(landing_dir), schemas.RISK_SCORES), f"{tmp_path}/out"
    )
    assert monitoring.result().isEmpty()
    trends = jobs.keep_lab_trends(
        read_stream(spark, str(landing_dir), schemas.LABEVENTS),
        stays,
        f"{tmp_path}/labs",
    )
    assert trends.result().select("delta").isEmpty()

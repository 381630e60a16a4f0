"""Test cohort selection on hand-written ICU stays."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import time_at, collect_by_key, make_df, read_report
from wardlens.errors import MissingInput
from wardlens.plans.cohort import (
    cohort_attrition,
    cohort_job,
    deduplicate_stays,
    outcome_label,
    select_cohort,
)
from wardlens.plans.study import CORRECTED
from wardlens.sources.schemas import ICUSTAYS, LABEL_DEATH, PATIENTS
from wardlens.sources.stages import read_stage


@pytest.fixture(scope="module")
def stays(spark):
    rows = [
        (1, 10, 100, "A", "A", time_at(0), time_at(6)),
        (2, 20, 200, "A", "A", time_at(0), time_at(6, -1)),
        (3, 30, 301, "A", "A", time_at(0), time_at(2)),
        (3, 31, 300, "A", "A", time_at(50), time_at(80)),
        (4, 40, 400, None, "A", time_at(0), None),
        (4, 41, 401, "B", "B", time_at(50), time_at(80)),
        (5, 50, 502, "A", "A", time_at(0), time_at(1)),
        (5, 50, 501, "A", "A", time_at(0), time_at(9)),
        (5, 50, 500, "A", "A", None, time_at(9)),
        (6, 60, 600, "A", "A", time_at(9), time_at(0)),
    ]
    return make_df(spark, ICUSTAYS.ddl, rows)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (1, 10, 100, time_at(30)),
        (1, 10, 100, time_at(20)),
        (1, 10, 100, None),
        (5, 99, 501, time_at(9)),
    ]
    return make_df(spark, LABEL_DEATH.ddl, rows)


def test_published_cohort_fills_nulls_from_later_stays_and_keeps_duplicate_labels(
    stays, labels
):
    cohort_df = select_cohort(stays, labels).select(
        "stay_id", "first_careunit", "los_hours", "mortality"
    )
    assert sorted(map(tuple, cohort_df.collect())) == [
        (100, "A", 6, False),
        (100, "A", 6, True),
        (100, "A", 6, True),
        (400, "B", 30, False),
        (501, "A", 9, False),
    ]


def test_corrected_cohort_keeps_first_stays_intact_without_duplicates(stays, labels):
    cohort = collect_by_key(select_cohort(stays, labels, CORRECTED), "stay_id")
    assert {
        stay_id: (row.deathtime, row.mortality) for stay_id, row in cohort.items()
    } == {100: (time_at(20), 1), 501: (None, 0)}


def test_deduplicate_stays_keeps_earliest_death_time(stays, labels):
    actual = collect_by_key(deduplicate_stays(select_cohort(stays, labels)), "stay_id")
    assert (actual[100].deathtime, actual[100].mortality, actual[400].mortality) == (
        time_at(20),
        1,
        0,
    )


def test_attrition_allows_row_count_increases(spark, stays, labels):
    patients_df = make_df(
        spark, PATIENTS.ddl, [{"subject_id": subject_id} for subject_id in (1, 2, 7)]
    )
    steps = cohort_attrition(patients_df, stays, labels).orderBy("step_no").collect()
    assert [(step.n, step.excluded) for step in steps] == [
        (3, 1),
        (2, -4),
        (6, 3),
        (3, -2),
        (5, 0),
    ]


def test_outcome_label_column_precedence(spark):
    ddl = "in_hospital_mortality int, mortality boolean, deathtime timestamp_ntz"
    df = make_df(spark, ddl, [(1, False, time_at(1))])
    labels = []
    for column in df.columns:
        labels.append(df.select(outcome_label(df)).first()[0])
        df = df.drop(column)
    assert labels == [1, 0, 1]
    with pytest.raises(MissingInput):
        outcome_label(df)


def test_job_writes_reports_and_rerun_replaces_cohort(spark, tiny_dir, tmp_path):
    published_run = cohort_job(spark, tiny_dir, tmp_path)
    cohort_size = published_run.read_table("cohort").count()
    assert (
        int(read_report(f"{published_run.path}/attrition.csv")[-1]["n"]) == cohort_size
    )
    assert (
        sum(
            int(row["n"])
            for row in read_report(f"{published_run.path}/class_balance.csv")
        )
        == cohort_size
    )

    cohort_job(spark, tiny_dir, tmp_path, CORRECTED)
    current_df = read_stage(spark, tmp_path, "cohort")
    assert dict(current_df.dtypes)["mortality"] == "int"
    assert current_df.groupBy("subject_id").count().agg(F.max("count")).first()[0] == 1


def test_job_does_not_resume_after_input_changes(spark, tiny_dir, stays, tmp_path):
    for table_name in ("patients", "label_death"):
        shutil.copy(f"{tiny_dir}/{table_name}.parquet", tmp_path)
    stays.limit(0).write.parquet(f"{tmp_path}/icustays.parquet")
    first_run, resumed_run = (
        cohort_job(spark, tmp_path, tmp_path / "out", resume=True) for _ in range(2)
    )
    assert (
        resumed_run.path == first_run.path and first_run.read_table("cohort").isEmpty()
    )

    stays.write.mode("append").parquet(f"{tmp_path}/icustays.parquet")
    assert (
        not cohort_job(spark, tmp_path, tmp_path / "out", resume=True)
        .read_table("cohort")
        .isEmpty()
    )

"""Cohort selection: each patient's first ICU stay, if it meets the minimum length of stay."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize_summary
from wardlens.errors import MissingInput
from wardlens.functions.times import hours_between
from wardlens.operators.episodes import attach_outcome, attrition, first_episode
from wardlens.operators.relational import restrict_to
from wardlens.operators.sampling import class_balance
from wardlens.plans.study import AS_PUBLISHED, LABEL, PATIENT, STAY, STAY_KEYS, Study
from wardlens.sources.schemas import ICUSTAYS, LABEL_DEATH, PATIENTS
from wardlens.sources.stages import Run, Stage
from wardlens.sources.tables import read_table, get_table_fingerprints

log = logging.getLogger(__name__)

COHORT = "cohort"


def first_stays(stays: DataFrame, study: Study = AS_PUBLISHED) -> DataFrame:
    """Return each patient's first stay, with its length of stay as ``los_hours``."""
    stays_with_los = stays.withColumn("los_hours", hours_between("intime", "outtime"))
    return first_episode(
        stays_with_los, PATIENT, "intime", STAY, fill_nulls=not study.whole_first_stay
    )


def select_index_stays(stays: DataFrame, study: Study = AS_PUBLISHED) -> DataFrame:
    """Return first stays that meet the minimum length. A short first stay excludes the patient altogether."""
    return first_stays(stays, study).filter(F.col("los_hours") >= study.min_stay_hours)


def with_mortality(
    stays: DataFrame, labels: DataFrame, repeats: bool = False
) -> DataFrame:
    """Add ``deathtime`` and the 0/1 label; a stay without a label row counts as survived."""
    return attach_outcome(stays, labels, STAY_KEYS, "deathtime", LABEL, repeats)


def select_cohort(
    stays: DataFrame, labels: DataFrame, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Return labelled index stays. The published config repeats a stay per label row and uses a boolean label."""
    if study.whole_first_stay:
        return with_mortality(select_index_stays(stays, study), labels)
    return with_mortality(
        select_index_stays(stays, study), labels, repeats=True
    ).withColumn(LABEL, F.col(LABEL) == 1)


def cohort_attrition(
    patients: DataFrame,
    stays: DataFrame,
    labels: DataFrame,
    study: Study = AS_PUBLISHED,
) -> DataFrame:
    """Return the row count at each of the five steps in the study's flow chart."""
    patients_with_stay = stays.select(PATIENT).distinct()
    return attrition(
        {
            "Initial patients": patients,
            "Patients with ICU stay": restrict_to(
                patients, patients_with_stay, PATIENT
            ),
            "First ICU stay only": patients_with_stay,
            f"ICU stay ≥ {study.min_stay_hours:g} hours": select_index_stays(
                stays, study
            ),
            "Final cohort": select_cohort(stays, labels, study),
        }
    )


def outcome_label(cohort: DataFrame) -> Column:
    """Derive the 0/1 label from the most explicit outcome column available in the cohort."""
    for name in ("in_hospital_mortality", LABEL):
        if name in cohort.columns:
            return F.col(name).cast("int")
    if "deathtime" not in cohort.columns:
        raise MissingInput(
            f"The cohort has none of in_hospital_mortality, {LABEL} and deathtime."
        )
    return F.col("deathtime").isNotNull().cast("int")


def deduplicate_stays(cohort: DataFrame) -> DataFrame:
    """Deduplicate stays, keeping the earliest ``deathtime`` and a positive label if any row records a death."""
    stay_cols = [
        name
        for name in cohort.columns
        if name not in ("in_hospital_mortality", LABEL, "deathtime")
    ]
    deathtime_aggs = (
        [F.min("deathtime").alias("deathtime")] if "deathtime" in cohort.columns else []
    )
    return cohort.groupBy(*stay_cols).agg(
        *deathtime_aggs, F.max(outcome_label(cohort)).alias(LABEL)
    )


def cohort_job(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    study: Study = AS_PUBLISHED,
    resume: bool = False,
) -> Run:
    """Write the ``cohort`` table and the ``attrition`` and ``class_balance`` reports."""
    inputs = PATIENTS, ICUSTAYS, LABEL_DEATH
    patients, stays, labels = run_concurrently(
        spark, [partial(read_table, spark, source_dir, table) for table in inputs]
    )

    def write_cohort(run: Run) -> None:
        balance = materialize_summary(
            class_balance(
                run.write_table(COHORT, select_cohort(stays, labels, study)), LABEL
            )
        )
        run.write_report("class_balance", balance, [LABEL])
        for died, stay_count, share in balance.collect():
            log.info(
                "%s: %d (%.1f%%)",
                "Deaths" if died else "Survivors",
                stay_count,
                100 * share,
            )

    def write_attrition(run: Run) -> None:
        run.write_report(
            "attrition", cohort_attrition(patients, stays, labels, study), ["step_no"]
        )

    def build(run: Run) -> None:
        run_concurrently(
            spark, [lambda: write_cohort(run), lambda: write_attrition(run)]
        )

    settings = study.settings("min_stay_hours", "whole_first_stay")
    run_config = {
        "sources": get_table_fingerprints(spark, source_dir, inputs),
        **settings,
    }
    return Stage(spark, out_dir, COHORT).produce(build, run_config, resume)

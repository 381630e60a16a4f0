"""Cohort selection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import new_scratch_path
from wardlens.operators.sampling import class_balance
from wardlens.plans import cohort
from wardlens.plans.study import CORRECTED, LABEL
from wardlens.queries.inputs import load_labelled_stays
from wardlens.sources.schemas import ICUSTAYS, LABEL_DEATH, PATIENTS
from wardlens.sources.tables import read_table


def cohort_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort job and return each patient's first ICU stay, if at least six hours long, once per label row."""
    return cohort.cohort_job(
        spark, data_dir, new_scratch_path(spark, "cohort")
    ).read_table(cohort.COHORT)


def cohort_select_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corrected cohort job and return exactly one row per patient, with all columns from their first stay."""
    return cohort.cohort_job(
        spark, data_dir, new_scratch_path(spark, "cohort"), CORRECTED
    ).read_table(cohort.COHORT)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients remaining and excluded at each selection step."""
    return cohort.cohort_attrition(
        *(
            read_table(spark, data_dir, table)
            for table in (PATIENTS, ICUSTAYS, LABEL_DEATH)
        )
    )


def cohort_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and proportions of survivors and deaths, overall and per care unit."""
    scopes = F.expr(
        "stack(2, 'all', null, 'unit', first_careunit) as (scope, careunit)"
    )
    return class_balance(
        load_labelled_stays(spark, data_dir).select(LABEL, scopes),
        LABEL,
        ["scope", "careunit"],
    )

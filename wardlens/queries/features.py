"""Feature engineering queries for the cohort's ICU stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import materialize
from wardlens.functions.icd import icd_chapter
from wardlens.operators.preparation import Preprocessor
from wardlens.operators.relational import join_many_to_many
from wardlens.plans import features
from wardlens.plans.description import get_model_features, to_nine_decimals
from wardlens.plans.series import hourly_series
from wardlens.plans.study import ADMISSION, AS_PUBLISHED, CORRECTED, LABEL, STAY, Study
from wardlens.queries.inputs import load_cohort_stays, load_labelled_stays
from wardlens.sources.schemas import (
    ADMISSIONS,
    CHARTEVENTS,
    DIAGNOSES,
    ICUSTAYS,
    LABEVENTS,
    PATIENTS,
)
from wardlens.sources.tables import SourceTables, read_table


def early_vitals_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vital signs in the first six hours by outcome, weighting each stay equally."""
    readings = features.vitals_in_window(
        read_table(spark, data_dir, CHARTEVENTS), load_labelled_stays(spark, data_dir)
    )
    stay_means = (
        readings.dropna(subset="value")
        .groupBy(STAY, "concept", LABEL)
        .agg(F.avg("value").alias("value"))
    )
    return stay_means.groupBy(F.col("concept").alias("vital"), LABEL).agg(
        F.count("*").alias("n_stays"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
    )


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded gender and age at admission for each cohort stay."""
    patients = read_table(spark, data_dir, PATIENTS)
    admissions = read_table(spark, data_dir, ADMISSIONS)
    return features.demographic_features(
        load_cohort_stays(spark, data_dir), patients, admissions
    )


def bmi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BMI from the earliest plausible height and weight in the first 24 hours."""
    return features.bmi_features(
        read_table(spark, data_dir, CHARTEVENTS), load_cohort_stays(spark, data_dir)
    )


def vital_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seven vital signs over the first six hours into 35 feature columns."""
    return features.vital_features(
        read_table(spark, data_dir, CHARTEVENTS), load_cohort_stays(spark, data_dir)
    )


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 16 lab tests over the first six hours into 128 columns; first and last values use file order."""
    return features.lab_features(
        read_table(spark, data_dir, LABEVENTS), load_cohort_stays(spark, data_dir)
    )


def lab_trends_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each lab item over the first six hours, ordering results by chart time."""
    trends = features.lab_trends(
        read_table(spark, data_dir, LABEVENTS),
        load_cohort_stays(spark, data_dir, CORRECTED),
    )
    return trends.drop("start_order", "end_order")


def hourly_measurement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each cohort stay's vital signs and lab results to hourly intervals, with forward fill."""
    chart_events = read_table(spark, data_dir, CHARTEVENTS)
    lab_events = read_table(spark, data_dir, LABEVENTS)
    return hourly_series(
        chart_events,
        lab_events,
        materialize(load_cohort_stays(spark, data_dir, CORRECTED)),
    )


def diagnosis_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis with its ICD chapter."""
    return read_table(spark, data_dir, DIAGNOSES).withColumn(
        "chapter", icd_chapter("icd_code", "icd_version")
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses by ICD chapter across all admissions that began before ICU entry."""
    return _build_history_features(spark, data_dir, AS_PUBLISHED)


def history_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses by chapter for prior admissions only, with corrected mapping of undotted and cancer codes."""
    return _build_history_features(spark, data_dir, CORRECTED)


def prior_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions that began before each ICU stay, with their diagnosis counts."""
    stays = read_table(spark, data_dir, ICUSTAYS)
    admissions = read_table(spark, data_dir, ADMISSIONS)
    stay_admissions = features.join_prior_admissions(
        stays, admissions, join_many_to_many
    )
    diagnosis_counts = read_table(spark, data_dir, DIAGNOSES).groupBy(ADMISSION).count()
    n_diagnoses = F.coalesce("count", F.lit(0)).alias("n_diagnoses")
    return stay_admissions.join(diagnosis_counts, ADMISSION, "left").select(
        *stay_admissions.columns, n_diagnoses
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cohort stay with its label and all 185 features."""
    return _build_feature_matrix(spark, data_dir, AS_PUBLISHED)


def feature_matrix_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix with all study corrections applied."""
    return _build_feature_matrix(spark, data_dir, CORRECTED)


def study_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clipped, imputed and standardized features in long format for the full, unsplit cohort."""
    matrix = materialize(to_nine_decimals(feature_matrix(spark, data_dir)))
    standardized = Preprocessor.fit(matrix, get_model_features(matrix)).cells(
        matrix, [STAY, LABEL]
    )
    return standardized.select(STAY, "feature", LABEL, "z")


def _build_history_features(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    admissions = read_table(spark, data_dir, ADMISSIONS)
    diagnoses = read_table(spark, data_dir, DIAGNOSES)
    return features.history_features(
        load_cohort_stays(spark, data_dir, study), admissions, diagnoses, study
    )


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    cohort = materialize(load_labelled_stays(spark, data_dir, study))
    return features.build_feature_matrix(
        cohort, SourceTables.read(spark, data_dir), study
    )

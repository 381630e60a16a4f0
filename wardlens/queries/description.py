"""Descriptive statistics for the registry feature file and the study cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.cluster import new_scratch_path
from wardlens.operators import comparison, distributions, profile
from wardlens.plans.cohort import cohort_job
from wardlens.plans.description import (
    TABLE_ONE,
    build_baseline_table,
    description_job,
    write_baseline_table,
)
from wardlens.plans.features import FEATURES, features_job
from wardlens.plans.study import BOX_FEATURES, HISTOGRAM_FEATURES, LABEL
from wardlens.queries.inputs import load_registry
from wardlens.sources.schemas import REGISTRY_FEATURES


def study_table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort, feature and description jobs and return the cohort's baseline characteristics."""
    out_dir = new_scratch_path(spark, "description")
    cohort_job(spark, data_dir, out_dir)
    features_path = features_job(spark, data_dir, out_dir).table_path(FEATURES)
    return description_job(spark, features_path, out_dir).read_table(TABLE_ONE)


def table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between survivors and non-survivors, returning typed columns."""
    return build_baseline_table(load_registry(spark, data_dir))


def table_one_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline characteristics to a CSV report and return its formatted rows."""
    stays_df = load_registry(spark, data_dir)
    return write_baseline_table(
        stays_df,
        build_baseline_table(stays_df),
        f"{new_scratch_path(spark, 'report')}/{TABLE_ONE}.csv",
    )


def feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature as binary, continuous or categorical, and report its range and mode."""
    return profile.classify_features(load_registry(spark, data_dir), REGISTRY_FEATURES)


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features with the most missing values."""
    return profile.missingness(load_registry(spark, data_dir), REGISTRY_FEATURES)


def welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between survivors and non-survivors for each continuous feature."""
    return comparison.welch_tests(
        load_registry(spark, data_dir), REGISTRY_FEATURES, LABEL
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each two-level feature against the outcome."""
    return comparison.chi_square_tests(
        load_registry(spark, data_dir), REGISTRY_FEATURES, LABEL
    )


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each low-cardinality feature against the outcome."""
    return comparison.level_counts(
        load_registry(spark, data_dir), REGISTRY_FEATURES, LABEL
    )


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age, BMI and diagnosis count by outcome, with outliers trimmed."""
    return distributions.trim_extremes(
        load_registry(spark, data_dir), HISTOGRAM_FEATURES, LABEL
    ).histogram()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of age, BMI and diagnosis count by outcome, with outliers trimmed."""
    return distributions.trim_extremes(
        load_registry(spark, data_dir), HISTOGRAM_FEATURES, LABEL
    ).density()


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers for the key vital sign and lab means by outcome."""
    return distributions.box_statistics(
        load_registry(spark, data_dir), BOX_FEATURES, LABEL
    )

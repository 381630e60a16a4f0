"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.preparation import Preprocessor
from wardlens.plans.cohort import select_index_stays, with_mortality
from wardlens.plans.study import AS_PUBLISHED, LABEL, STAY, Study
from wardlens.sources.schemas import (
    ICUSTAYS,
    LABEL_DEATH,
    REGISTRY_FEATURES,
    REGISTRY_STAYS,
)
from wardlens.sources.tables import find_table, read_table


def load_cohort_stays(
    spark: SparkSession, data_dir: str, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Load the cohort's stays without labels."""
    return select_index_stays(read_table(spark, data_dir, ICUSTAYS), study)


def load_labelled_stays(
    spark: SparkSession, data_dir: str, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Load one row per cohort stay with a 0/1 mortality label."""
    return with_mortality(
        load_cohort_stays(spark, data_dir, study),
        read_table(spark, data_dir, LABEL_DEATH),
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry, a feature table of stays from other hospitals."""
    return read_table(spark, data_dir, REGISTRY_STAYS)


def get_registry_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the table read by :func:`load_registry`."""
    return find_table(spark, data_dir, REGISTRY_STAYS).path


def load_standardized_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Preprocessor]:
    """Return labelled registry stays with standardized ``features`` and the preprocessor fitted on all stays."""
    stays = load_registry(spark, data_dir)
    preprocessor = Preprocessor.fit(stays, REGISTRY_FEATURES)
    return preprocessor.vectors(stays, [STAY, LABEL]), preprocessor

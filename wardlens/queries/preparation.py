"""Preprocessing, splitting and resampling of registry features for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import materialize, new_scratch_path
from wardlens.operators import preparation, sampling
from wardlens.operators.neighbours import nearest_neighbours
from wardlens.operators.oversampling import get_minority_class, smote
from wardlens.operators.preparation import Preprocessor
from wardlens.plans.study import LABEL, NON_FEATURE_COLUMNS, STAY
from wardlens.plans.training_sets import (
    SETS,
    save_preprocessor,
    save_splits,
    split_and_fit_preprocessor,
    training_sets_job,
)
from wardlens.queries.inputs import (
    load_registry,
    get_registry_path,
    load_standardized_registry,
)
from wardlens.sources.schemas import REGISTRY_FEATURES

NEIGHBOUR_RECALL = 0.9


def model_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns qualify as model features and why the others are excluded."""
    return preparation.column_roles(
        load_registry(spark, data_dir), LABEL, NON_FEATURE_COLUMNS
    )


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each feature to its 1st and 99th percentiles."""
    return preparation.winsorize(
        load_registry(spark, data_dir), REGISTRY_FEATURES, [STAY, LABEL]
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with each feature's median."""
    return preparation.impute_median(
        load_registry(spark, data_dir), REGISTRY_FEATURES, [STAY]
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip, impute and scale each feature to zero mean and unit variance."""
    stays = load_registry(spark, data_dir)
    return Preprocessor.fit(stays, REGISTRY_FEATURES).cells(stays, [STAY])


def preparation_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each feature's clipping, imputation and scaling parameters for preprocessing new stays."""
    preprocessor = Preprocessor.fit(load_registry(spark, data_dir), REGISTRY_FEATURES)
    return save_preprocessor(
        spark, preprocessor, new_scratch_path(spark, "preparation")
    )


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clip bounds and medians with a quantile sketch, and count the values that would be clipped."""
    return preparation.approx_clip_bounds(
        load_registry(spark, data_dir), REGISTRY_FEATURES
    )


def prepare_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the training set only, save it and apply it to all splits."""
    stays, preprocessor = split_and_fit_preprocessor(
        load_registry(spark, data_dir), on_train=True
    )
    save_preprocessor(spark, preprocessor, new_scratch_path(spark, "preparation"))
    return preprocessor.cells(stays, [STAY, "split", LABEL]).select(
        STAY, "feature", "split", LABEL, "z"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each stay's assignment in an exact, stratified 70/15/15 split."""
    splits = sampling.stratified_split(
        load_registry(spark, data_dir).select(STAY, LABEL), LABEL, [STAY]
    )
    return save_splits(splits, new_scratch_path(spark, "splits"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stay to one of five equally sized folds, stratified by mortality."""
    return sampling.stratified_folds(
        load_registry(spark, data_dir).select(STAY, LABEL), LABEL, [STAY]
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each stay so that both outcome classes have the same total weight."""
    return sampling.with_balanced_weights(
        load_registry(spark, data_dir).select(STAY, LABEL), LABEL
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stay's five nearest neighbours within the minority class."""
    return nearest_neighbours(_load_minority_rows(spark, data_dir), STAY, "features")


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stay's five approximate nearest neighbours within the minority class, at about 90% recall."""
    return nearest_neighbours(
        _load_minority_rows(spark, data_dir), STAY, "features", recall=NEIGHBOUR_RECALL
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all standardized stays plus enough synthetic minority samples (SMOTE) to balance the classes."""
    stays, _ = load_standardized_registry(spark, data_dir)
    return smote(materialize(stays), LABEL, STAY)


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the training, validation and test sets, with classes balanced in the training set."""
    return training_sets_job(
        spark, get_registry_path(spark, data_dir), new_scratch_path(spark, "sets")
    ).read_table(SETS)


def _load_minority_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    stays, _ = load_standardized_registry(spark, data_dir)
    return stays.filter(
        F.col(LABEL) == get_minority_class(sampling.class_counts(stays, LABEL))
    )

"""Evaluation metrics for deployed risk models, computed from their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import new_scratch_path
from wardlens.functions.values import predict_label
from wardlens.operators import metrics
from wardlens.plans.evaluation import (
    DEATH_METRIC_NAMES,
    threshold_scores,
    write_model_comparison,
    subgroup_errors,
)
from wardlens.queries.inputs import load_registry
from wardlens.sources.schemas import RISK_SCORES
from wardlens.sources.tables import read_table

_BY_MODEL = ("model",)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at both the inclusive (>= 0.5) and strict (> 0.5) thresholds."""
    predictions_by_rule = F.create_map(
        F.lit("inclusive"),
        predict_label("score", inclusive=True),
        F.lit("strict"),
        predict_label("score", inclusive=False),
    )
    predictions_df = _load_scores(spark, data_dir).select(
        "model", "label", F.explode(predictions_by_rule).alias("rule", "predicted")
    )
    return metrics.confusion(predictions_df, ["model", "rule"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(
        _load_scores(spark, data_dir, inclusive=False), _BY_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return metrics.roc_curve(_load_threshold_counts(spark, data_dir), _BY_MODEL)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, with one point per distinct score."""
    return metrics.precision_recall_curve(
        _load_threshold_counts(spark, data_dir), _BY_MODEL
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve and AUC using about 1,000 points."""
    return metrics.approx_roc_curve(_load_scores(spark, data_dir), _BY_MODEL)


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, trapezoidal PR AUC and average precision."""
    auc_df = metrics.auc_metrics(_load_threshold_counts(spark, data_dir), _BY_MODEL)
    return auc_df.withColumnsRenamed(
        {"n_positive": "n_deaths", "n_negative": "n_survivors"}
    )


def roc_area_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, standard error and 95% CI, to distinguish real differences from noise."""
    return metrics.roc_auc_intervals(_load_threshold_counts(spark, data_dir), _BY_MODEL)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1 for deaths, as an alternative to 0.5."""
    return metrics.best_thresholds(
        _load_threshold_counts(spark, data_dir), _BY_MODEL
    ).withColumnsRenamed(DEATH_METRIC_NAMES)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted risk with the observed mortality rate in ten score bins."""
    return metrics.calibration_curve(_load_scores(spark, data_dir), _BY_MODEL)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report comparing the models on the six summary metrics and return its rows."""
    return write_model_comparison(
        _load_scores(spark, data_dir),
        f"{new_scratch_path(spark, 'report')}/comparison.csv",
    )


def subgroup_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error counts and ROC AUC by care unit and by gender."""
    return subgroup_errors(
        _load_scores(spark, data_dir),
        load_registry(spark, data_dir),
        ["first_careunit", "gender_numeric"],
    )


def _load_scores(
    spark: SparkSession, data_dir: str, inclusive: bool = True
) -> DataFrame:
    return threshold_scores(read_table(spark, data_dir, RISK_SCORES), inclusive)


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_counts(_load_scores(spark, data_dir), _BY_MODEL)

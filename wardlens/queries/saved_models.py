"""Scoring, feature attribution and validation for pretrained models stored as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import materialize, new_scratch_path
from wardlens.models.attribution import dot_plot_rows, top_features
from wardlens.models.learners import LOGISTIC
from wardlens.models.linear import LinearModel
from wardlens.models.trees import TreeEnsembles
from wardlens.operators.relational import union_by_name
from wardlens.plans.evaluation import summary_metrics
from wardlens.plans.modelling import SHAPLEY_VALUES
from wardlens.plans.scoring import RISKS, risk_scoring_job
from wardlens.plans.study import LABEL, SAVED_MODEL_INTERCEPT, STAY
from wardlens.queries.inputs import load_registry
from wardlens.sources.schemas import ENSEMBLE_TREES, LINEAR_TERMS, REGISTRY_FEATURES
from wardlens.sources.stages import write_stage
from wardlens.sources.tables import SourceTables, read_table


def load_linear_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the saved logistic regression model for the registry features."""
    return LinearModel.from_table(
        read_table(spark, data_dir, LINEAR_TERMS),
        REGISTRY_FEATURES,
        SAVED_MODEL_INTERCEPT,
    )


def load_tree_models(spark: SparkSession, data_dir: str) -> TreeEnsembles:
    """Load the saved random forest and boosted tree models for the registry features."""
    return TreeEnsembles(read_table(spark, data_dir, ENSEMBLE_TREES), REGISTRY_FEATURES)


def linear_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's mortality risk with the logistic regression model."""
    return load_linear_model(spark, data_dir).score(
        load_registry(spark, data_dir), [STAY]
    )


def tree_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stay's mortality risk with the random forest and boosted tree models."""
    return load_tree_models(spark, data_dir).score(
        load_registry(spark, data_dir), [STAY]
    )


def stay_risk_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ICU stay with all three saved models, directly from the unlabelled source tables."""
    source_tables = SourceTables.read(spark, data_dir, labelled=False)
    models = load_linear_model(spark, data_dir), load_tree_models(spark, data_dir)
    return risk_scoring_job(
        source_tables, *models, new_scratch_path(spark, "risks")
    ).read_table(RISKS)


def linear_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's Shapley values per stay and feature, on the log-odds scale."""
    return (
        load_linear_model(spark, data_dir)
        .shapley_values(load_registry(spark, data_dir), [STAY])
        .drop("value")
    )


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree model's exact Shapley values per stay and feature."""
    return (
        load_tree_models(spark, data_dir)
        .shapley_values(load_registry(spark, data_dir), [STAY])
        .drop("value")
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 20 features by Shapley importance."""
    linear_shap = linear_shapley_values(spark, data_dir).withColumn(
        "model", F.lit(LOGISTIC.name)
    )
    shap_values = union_by_name(
        df.select("model", "feature", "phi")
        for df in (linear_shap, tree_shapley_values(spark, data_dir))
    )
    return top_features(shap_values, ["model"])


def attribution_dot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's raw and Shapley values for the logistic model's top 20 features."""
    shap_values = load_linear_model(spark, data_dir).shapley_values(
        load_registry(spark, data_dir), [STAY]
    )
    return dot_plot_rows(shap_values).select(
        STAY, "feature", "place", F.col("value").alias("raw_value"), "phi"
    )


def tree_attribution_dot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's raw and Shapley values for each tree model's top 20 features."""
    shap_values = load_tree_models(spark, data_dir).shapley_values(
        load_registry(spark, data_dir), [STAY]
    )
    plot_rows = dot_plot_rows(
        write_stage(
            shap_values, new_scratch_path(spark, "attributions"), SHAPLEY_VALUES
        ),
        ["model"],
    )
    return plot_rows.select(
        "model", STAY, "feature", "place", F.col("value").alias("raw_value"), "phi"
    )


def saved_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six evaluation metrics for all three models on the registry."""
    stays = load_registry(spark, data_dir)
    passthrough_cols = [STAY, LABEL]
    linear_scores = (
        load_linear_model(spark, data_dir)
        .score(stays, passthrough_cols)
        .withColumnRenamed("log_odds", "model_output")
    )
    tree_scores = load_tree_models(spark, data_dir).score(stays, passthrough_cols)
    scored = union_by_name(
        [linear_scores.withColumn("model", F.lit(LOGISTIC.name)), tree_scores]
    )
    # Round to nine decimal places so that floating-point summation order does not break ties.
    score = F.round("model_output", 9).alias("score")
    return summary_metrics(
        materialize(
            scored.select("model", F.col(LABEL).alias("label"), score, "predicted")
        )
    )

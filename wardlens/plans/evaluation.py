"""Risk model evaluation: summary metrics, subgroup analysis, and cross-validation without data leakage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize, materialize_summary
from wardlens.functions.values import predict_label
from wardlens.models.folds import materialize_training_rows
from wardlens.models.learners import Learner, Settings
from wardlens.models.risk_model import RiskModel
from wardlens.operators import metrics
from wardlens.operators.oversampling import smote
from wardlens.operators.preparation import Preprocessor
from wardlens.operators.relational import union_by_name
from wardlens.operators.sampling import FOLDS, stratified_folds
from wardlens.plans.description import get_model_features
from wardlens.plans.study import LABEL, STAY
from wardlens.sources.csv_files import write_report
from wardlens.sources.schemas import RISK_SCORES
from wardlens.sources.stages import Run, Stage
from wardlens.sources.tables import read_table

SCORE_LOG = "score_log"
SUMMARY_METRICS = (
    "auc_roc",
    "auc_pr",
    "accuracy",
    "death_precision",
    "death_recall",
    "death_f1",
)
DEATH_METRIC_NAMES = {
    "precision": "death_precision",
    "recall": "death_recall",
    "f1": "death_f1",
}


def threshold_scores(score_log: DataFrame, inclusive: bool = True) -> DataFrame:
    """Filter a batch or streaming score log to valid rows and add ``predicted`` using a 0.5 threshold."""
    return metrics.filter_valid_scores(score_log, LABEL, "score").withColumn(
        "predicted", predict_label("score", inclusive)
    )


def summary_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Return the row count ``n`` and :data:`SUMMARY_METRICS` per group, with death as the positive class."""
    return (
        metrics.evaluate(scored_df, group_cols)
        .withColumnsRenamed(DEATH_METRIC_NAMES)
        .select(*group_cols, "n", *SUMMARY_METRICS)
    )


def write_model_comparison(scored_df: DataFrame, path: str) -> DataFrame:
    """Write each model's summary metrics to a single CSV file and return them."""
    comparison = materialize_summary(summary_metrics(scored_df).drop("n"))
    write_report(comparison, path, order_by=["model"])
    return comparison


def score_log_job(spark: SparkSession, source_dir: str, out_dir: str) -> Run:
    """Evaluate the models in the ``risk_scores`` table.

    Writes the CSV reports ``comparison``, ``class_report``, ``roc_area_intervals``, ``best_thresholds`` and
    ``calibration``. The comparison is also stored as a table.
    """
    scored_df = threshold_scores(read_table(spark, source_dir, RISK_SCORES))
    group_cols = ["model"]

    def build(run: Run) -> None:
        counts = materialize(metrics.threshold_counts(scored_df, group_cols))
        reports = [
            (
                "comparison",
                run.write_table("comparison", summary_metrics(scored_df)),
                group_cols,
            ),
            (
                "class_report",
                metrics.classification_report(scored_df, group_cols),
                [*group_cols, "label"],
            ),
            (
                "roc_area_intervals",
                metrics.roc_auc_intervals(counts, group_cols),
                group_cols,
            ),
            (
                "best_thresholds",
                metrics.best_thresholds(counts, group_cols).withColumnsRenamed(
                    DEATH_METRIC_NAMES
                ),
                group_cols,
            ),
            (
                "calibration",
                metrics.calibration_curve(scored_df, group_cols),
                [*group_cols, "bin_no"],
            ),
        ]
        run_concurrently(
            spark, [partial(run.write_report, *report) for report in reports]
        )

    return Stage(spark, out_dir, SCORE_LOG).produce(build, {"sources": str(source_dir)})


def subgroup_errors(
    scored_df: DataFrame, stays: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each model's false negatives, false positives and ROC AUC for every value of the stays' ``attributes``."""
    subgroups = F.array(
        *(
            F.struct(
                F.lit(name).alias("attribute"),
                F.col(name).cast("string").alias("subgroup"),
            )
            for name in attributes
        )
    )
    joined_df = materialize(
        scored_df.join(stays, STAY).select(
            "model", "label", "score", "predicted", *attributes
        )
    )
    group_cols = ["model", "attribute", "subgroup"]
    metrics_df = metrics.evaluate(
        joined_df.select("*", F.inline(subgroups)), group_cols
    )
    return metrics_df.select(
        *group_cols, "n", F.col("n_positive").alias("n_deaths"), "fn", "fp", "auc_roc"
    )


def cross_validate_pipeline(
    features_df: DataFrame,
    learner: Learner,
    hyperparams: Settings,
    recall: float | None = None,
) -> DataFrame:
    """Return row counts and AUC metrics per fold, fitting preprocessing and oversampling on the training folds only."""
    features = get_model_features(features_df)
    folds_df = stratified_folds(features_df, LABEL, [STAY])

    def fit_and_score_fold(fold: int) -> DataFrame:
        train_df = folds_df.filter(F.col("fold") != fold)
        preprocessor = Preprocessor.fit(train_df, features)
        preprocessed_df = materialize(preprocessor.vectors(train_df, [STAY, LABEL]))
        oversampled_df = materialize_training_rows(
            smote(preprocessed_df, LABEL, STAY, recall=recall),
            LABEL,
            [STAY, "copy_no"],
            FOLDS,
        )
        n_train, n_synthetic = oversampled_df.agg(
            F.count_if(F.col("copy_no") == 0), F.count_if(F.col("copy_no") > 0)
        ).first()
        model = RiskModel.fit(learner, hyperparams, preprocessor, oversampled_df)
        scored_df = model.score(folds_df.filter(F.col("fold") == fold), ["fold", LABEL])
        count_exprs = f"{n_train}L as n_train", f"{n_synthetic}L as n_synthetic"
        return scored_df.selectExpr(
            "fold", *count_exprs, f"{LABEL} as label", "model_output as score"
        )

    scores = materialize(
        union_by_name(
            run_concurrently(
                features_df.sparkSession,
                [partial(fit_and_score_fold, fold) for fold in range(FOLDS)],
            )
        )
    )
    group_cols = ["fold", "n_train", "n_synthetic"]
    return metrics.auc_metrics(
        metrics.threshold_counts(scores, group_cols), group_cols
    ).selectExpr(
        "fold",
        "n_positive + n_negative as n_valid",
        "n_train",
        "n_synthetic",
        "auc_roc",
        "average_precision",
    )

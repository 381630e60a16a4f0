"""Feature ablation: measure each feature group's contribution to mortality prediction by refitting without it."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, create_local_table
from wardlens.functions.values import nested_literal
from wardlens.models.learners import LOGISTIC
from wardlens.operators.metrics import auc_metrics, threshold_counts
from wardlens.operators.relational import union_by_name
from wardlens.operators.sampling import TEST
from wardlens.plans.modelling import PREDICTIONS
from wardlens.plans.study import LABEL, STAY, DEFAULT_HYPERPARAMS
from wardlens.plans.training_sets import build_preprocessed_splits
from wardlens.sources.stages import Run, Stage

ABLATION, NOTHING = "ablation", "none"

_FIT_RESULT_SCHEMA = "left_out string, n_features int, n_train bigint, objective double"


def ablation_job(
    features_df: DataFrame, feature_groups: Mapping[str, Collection[str]], out_dir: str
) -> Run:
    """Fit a ridge logistic model on all features, then refit it without each of the ``feature_groups``.

    All fits share one split and one preprocessor, fitted on the training stays without resampling. Writes the
    test ``predictions``, and an ``ablation`` table and CSV with each fit's test AUCs and drop in ROC AUC.
    """
    spark = features_df.sparkSession
    splits = build_preprocessed_splits(features_df, on_train=True)
    train_df = splits.train_rows()
    test_df = splits.split(TEST)
    n_train = train_df.count()

    def fit_without_group(
        group: str, excluded_features: Collection[str]
    ) -> tuple[tuple, DataFrame]:
        positions = [
            i
            for i, name in enumerate(splits.preparation.features)
            if name not in excluded_features
        ]
        selected_features = F.transform(
            nested_literal(positions, "array<int>"), lambda i: F.get("features", i)
        )
        model = LOGISTIC.fit(
            train_df.withColumn("features", selected_features),
            DEFAULT_HYPERPARAMS[LOGISTIC.name],
        )
        scored_df = LOGISTIC.score(
            model, test_df.withColumn("features", selected_features)
        ).withColumn("left_out", F.lit(group))
        return (group, len(positions), n_train, model.objective), scored_df.select(
            "left_out", STAY, LABEL, "probability"
        )

    def build(run: Run) -> None:
        ablations = {NOTHING: (), **feature_groups}
        fit_results, scored_dfs = zip(
            *run_concurrently(
                spark,
                [
                    partial(fit_without_group, *ablation)
                    for ablation in ablations.items()
                ],
            )
        )
        predictions_df = run.write_table(PREDICTIONS, union_by_name(scored_dfs))
        group_cols = ["left_out"]
        counts = threshold_counts(
            predictions_df.withColumnsRenamed({LABEL: "label", "probability": "score"}),
            group_cols,
        )
        baseline_auc = F.max(
            F.when(F.col("left_out") == NOTHING, F.col("auc_roc"))
        ).over(Window.partitionBy())
        metrics_df = create_local_table(spark, _FIT_RESULT_SCHEMA, fit_results).join(
            auc_metrics(counts, group_cols), group_cols, "left"
        )
        comparison = metrics_df.select(
            "left_out",
            "n_features",
            "n_train",
            F.coalesce(F.col("n_positive") + F.col("n_negative"), F.lit(0)).alias(
                "n_test"
            ),
            "objective",
            "auc_roc",
            "auc_pr",
            (baseline_auc - F.col("auc_roc")).alias("auc_roc_loss"),
        )
        run.write_report(ABLATION, run.write_table(ABLATION, comparison), group_cols)

    return Stage(spark, out_dir, ABLATION).produce(build)

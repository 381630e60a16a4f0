"""Model training jobs: tune, refit, save, evaluate and explain a classifier on the stored training sets."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, create_local_table
from wardlens.models.attribution import top_features
from wardlens.models.learners import LOGISTIC, Learner, Settings
from wardlens.models.risk_model import RiskModel
from wardlens.models.search import Search
from wardlens.operators.metrics import (
    classification_report,
    confusion,
    precision_recall_curve,
    roc_curve,
    threshold_counts,
)
from wardlens.operators.sampling import TEST
from wardlens.plans.evaluation import summary_metrics
from wardlens.plans.study import LABEL, STAY
from wardlens.plans.training_sets import SETS, TrainingSets
from wardlens.sources.files import Location
from wardlens.sources.stages import Progress, Run, Stage

PREDICTIONS = "predictions"
METRICS = "metrics"
SHAPLEY_VALUES = "shapley_values"
TREE_SEARCH = "tree_search"
TOP_COEFFICIENTS = 10

_FIT_RESULT_SCHEMA = (
    "model string, candidate int, fold int, params string, n_trees int, n_train bigint, n_valid bigint, "
    "auc_roc double, mean_score double, is_best boolean"
)


def get_search_checkpoint(
    spark: SparkSession, out_dir: str | Location, resume: bool = True
) -> Progress:
    """Return the checkpoint of completed candidates' scores, shared by the jobs that write to ``out_dir``."""
    return Progress(Location(spark, out_dir) / "searches", resume)


def fit_on_train(sets: TrainingSets, learner: Learner, params: Settings) -> RiskModel:
    """Fit one model on the full training set."""
    return RiskModel.fit(learner, params, sets.preparation, sets.train_rows())


def get_test_predictions(predictions: DataFrame, model: str) -> DataFrame:
    """Return a model's test set predictions in the schema the metric functions expect."""
    return predictions.filter(F.col("split") == TEST).select(
        F.lit(model).alias("model"),
        F.col(LABEL).alias("label"),
        F.col("probability").alias("score"),
        "predicted",
    )


def write_explanation(run: Run, model: RiskModel, rows: DataFrame) -> DataFrame:
    """Write the Shapley values for ``rows`` and the top features, and return the values read back from storage."""
    shapley_values = run.write_table(SHAPLEY_VALUES, model.explain(rows, [STAY]))
    run.write_report("top_features", top_features(shapley_values), ["place"])
    return shapley_values


def model_job(
    spark: SparkSession,
    out_dir: str,
    search: Search,
    resume: bool = False,
    progress: Progress | None = None,
) -> Run:
    """Run ``search`` on the training sets in ``out_dir`` and save the best model under the learner's name.

    Tables: ``predictions`` for every stay; ``metrics``, ``roc_curve``, ``precision_recall_curve`` and
    ``shapley_values`` for the test set. CSV reports: ``search``, ``metrics``, ``confusion``,
    ``class_report``, ``top_features`` and, for a logistic model, ``coefficients``.

    With ``resume``, candidates already cross-validated on the same training sets are skipped.
    Pass ``progress`` to checkpoint their scores outside ``out_dir``.
    """
    sets_run = Stage(spark, out_dir, SETS).require()
    learner = search.learner
    stage = Stage(spark, out_dir, learner.name)

    def build(run: Run) -> None:
        sets = TrainingSets.read(sets_run)
        result = search.run(
            sets.folds(), progress or get_search_checkpoint(spark, out_dir, resume)
        )
        run.facts.update(left_out=search.left_out, tuning_failure=result.failure)
        model = fit_on_train(sets, learner, result.best).write(run)
        write_tasks = [
            partial(_write_evaluation, run, model, sets),
            partial(write_explanation, run, model, sets.split(TEST)),
            partial(
                run.write_report, "search", result.to_table(spark), ["params", "fold"]
            ),
        ]
        if learner is LOGISTIC:
            coefficients = LOGISTIC.named(
                model.classifier, sets.preparation.features
            ).coefficients(spark)
            top_coefficients = coefficients.filter(
                F.col("abs_rank") <= TOP_COEFFICIENTS
            )
            write_tasks.append(
                partial(
                    run.write_report, "coefficients", top_coefficients, ["abs_rank"]
                )
            )
        run_concurrently(spark, write_tasks)

    recipe = {
        "sets": sets_run.path,
        "learner": repr(learner),
        "candidates": search.candidates,
        "metric": search.metric,
    }
    return stage.produce(build, recipe, resume)


def tree_search_job(
    spark: SparkSession,
    out_dir: str,
    searches: Sequence[Search],
    progress: Progress | None = None,
) -> Run:
    """Cross-validate tree models on the training sets in ``out_dir`` and write per-fold scores to ``tree_search``.

    No model is refitted. Completed candidates are checkpointed for reuse on restart or by a later :func:`model_job`.
    """
    sets_run = Stage(spark, out_dir, SETS).require()
    folds, progress = TrainingSets.read(
        sets_run
    ).folds(), progress or get_search_checkpoint(spark, out_dir)
    fold_sizes = folds.sizes()

    def run_search(search: Search) -> list[tuple]:
        result = search.run(folds, progress)
        learner = search.learner
        return [
            (
                learner.name,
                candidate_idx + 1,
                fold,
                json.dumps(params),
                params[learner.size_setting],
                *fold_sizes[fold],
            )
            + (score, result.mean_scores[candidate_idx], params == result.best)
            for candidate_idx, params in enumerate(result.candidates)
            for fold, score in enumerate(result.fold_scores[candidate_idx])
        ]

    def build(run: Run) -> None:
        rows = sum(
            run_concurrently(
                spark, [partial(run_search, search) for search in searches]
            ),
            [],
        )
        search_results = run.write_table(
            TREE_SEARCH, create_local_table(spark, _FIT_RESULT_SCHEMA, rows).coalesce(1)
        )
        run.write_report(TREE_SEARCH, search_results, ["model", "candidate", "fold"])
        run.facts["left_out"] = {
            search.learner.name: search.left_out for search in searches
        }

    return Stage(spark, out_dir, TREE_SEARCH).produce(build, {"sets": sets_run.path})


def _write_evaluation(run: Run, model: RiskModel, sets: TrainingSets) -> None:
    predictions = model.score_prepared(sets.real()).select(
        STAY, LABEL, "split", "probability", "predicted"
    )
    test_predictions = get_test_predictions(
        run.write_table(PREDICTIONS, predictions), model.learner.name
    )
    group_keys = ["model"]
    counts = threshold_counts(test_predictions, group_keys)
    run_concurrently(
        test_predictions.sparkSession,
        [
            lambda: run.write_report(
                METRICS,
                run.write_table(METRICS, summary_metrics(test_predictions)).drop("n"),
            ),
            lambda: run.write_report(
                "confusion", confusion(test_predictions, group_keys)
            ),
            lambda: run.write_report(
                "class_report",
                classification_report(test_predictions, group_keys),
                ["label"],
            ),
            lambda: run.write_table("roc_curve", roc_curve(counts, group_keys)),
            lambda: run.write_table(
                "precision_recall_curve", precision_recall_curve(counts, group_keys)
            ),
        ],
    )

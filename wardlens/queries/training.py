"""Queries for model training, hyperparameter tuning and the end-to-end study.

Queries that tune a tree model cross-validate all 25 candidates on five folds. MLlib runs one Spark job per
tree level, so this is slow even on small data. Completed candidates are checkpointed for the lifetime of the
process, so a later query on identical folds does not refit them.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import (
    run_concurrently,
    materialize,
    get_process_folder,
    new_scratch_path,
)
from wardlens.models.folds import Folds, assign_folds, materialize_training_rows
from wardlens.models.learners import BOOSTED, FOREST, LEARNERS, LOGISTIC, Learner
from wardlens.models.risk_model import RiskModel
from wardlens.operators.relational import union_by_name
from wardlens.operators.sampling import TEST
from wardlens.plans.ablation import ABLATION, ablation_job
from wardlens.plans.corrections import correction_effects
from wardlens.plans.end_to_end import COMPARISON, run_study
from wardlens.plans.evaluation import cross_validate_pipeline
from wardlens.plans.features import feature_groups
from wardlens.plans.modelling import (
    PREDICTIONS,
    SHAPLEY_VALUES,
    TREE_SEARCH,
    fit_on_train,
    model_job,
    get_search_checkpoint,
    tree_search_job,
    write_explanation,
)
from wardlens.plans.study import (
    AS_PUBLISHED,
    CORRECTED,
    FULL_SEARCHES,
    LABEL,
    STAY,
    DEFAULT_HYPERPARAMS,
    Study,
)
from wardlens.plans.training_sets import (
    TrainingSets,
    build_preprocessed_splits,
    training_sets_job,
)
from wardlens.queries.features import feature_matrix_corrected
from wardlens.queries.inputs import (
    load_registry,
    get_registry_path,
    load_standardized_registry,
)
from wardlens.sources.stages import Progress, Stage
from wardlens.sources.tables import SourceTables


def logistic_l2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced ridge logistic regression and return its ranked coefficients."""
    return _fit_coefficients(spark, data_dir, c=1.0, penalty="l2")


def logistic_l1_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced lasso logistic regression and return its coefficients, flagging the nonzero ones."""
    coefficients_df = _fit_coefficients(spark, data_dir, c=0.01, penalty="l1")
    return coefficients_df.select(
        "feature",
        "coefficient",
        (F.col("coefficient") != 0).alias("selected"),
        "objective",
    )


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 12 logistic regression candidates by five-fold average precision, then refit and save the best."""
    standardized_df, preprocessor = load_standardized_registry(spark, data_dir)
    folds = Folds.of(assign_folds(standardized_df, LABEL, [STAY]), LABEL)
    result = FULL_SEARCHES[LOGISTIC.name].run(folds)
    RiskModel.fit(LOGISTIC, result.best, preprocessor, folds.rows).save(
        spark, new_scratch_path(spark, "model")
    )
    scores_df = result.to_table(spark).withColumn(
        "params", F.from_json("params", "c double, penalty string")
    )
    return scores_df.select(
        "params.*",
        "fold",
        F.col("score").alias("average_precision"),
        "mean_score",
        "is_best",
    )


def leak_free_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold logistic regression metrics, with preprocessing and oversampling done inside each fold."""
    return cross_validate_pipeline(
        load_registry(spark, data_dir), LOGISTIC, DEFAULT_HYPERPARAMS[LOGISTIC.name]
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with an untuned, class-balanced random forest."""
    return _untuned_predictions(spark, data_dir, FOREST)


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with an untuned gradient-boosted model."""
    return _untuned_predictions(spark, data_dir, BOOSTED)


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stay with three models as trained, then again from raw features after saving and reloading them."""
    stays_df = load_registry(spark, data_dir)
    sets = build_preprocessed_splits(stays_df, on_train=True)

    def score_round_trip(learner: Learner) -> DataFrame:
        path = new_scratch_path(spark, "model")
        before_df = (
            _fit_untuned_model(sets, learner)
            .save(spark, path)
            .score_prepared(sets.real())
        )
        after_df = (
            RiskModel.load(spark, path)
            .score(stays_df, [STAY])
            .selectExpr(STAY, "probability as probability_after")
        )
        return before_df.join(after_df, STAY).selectExpr(
            f"'{learner.name}' as model",
            STAY,
            LABEL,
            "split",
            "probability as probability_before",
            "probability_after",
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(score_round_trip, learner) for learner in LEARNERS.values()]
        )
    )


def trained_tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and a boosted model, and return exact Shapley values for every test stay."""
    sets = build_preprocessed_splits(load_registry(spark, data_dir), on_train=False)
    out_dir = new_scratch_path(spark, "attributions")
    test_df = sets.split(TEST)

    def compute_attributions(learner: Learner) -> DataFrame:
        model = _fit_untuned_model(sets, learner)
        run = Stage(spark, out_dir, learner.name).produce(
            lambda run: write_explanation(run, model.write(run), test_df)
        )
        shapley_df = run.read_table(SHAPLEY_VALUES).join(
            model.score_prepared(test_df).select(STAY, "model_output"), STAY
        )
        return shapley_df.select(F.lit(learner.name).alias("model"), "*")

    return union_by_name(
        run_concurrently(
            spark,
            [partial(compute_attributions, learner) for learner in (FOREST, BOOSTED)],
        )
    )


def logistic_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with the tuned logistic regression and include its hyperparameters."""
    predictions_df, settings = _run_model_job(spark, data_dir, LOGISTIC)
    return predictions_df.withColumns(
        {name: F.lit(value) for name, value in settings.items()}
    )


def forest_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with the best of 25 random forests and include its hyperparameters."""
    predictions_df, settings = _run_model_job(spark, data_dir, FOREST)
    return predictions_df.withColumn("params", F.lit(json.dumps(settings)))


def boosted_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with the best of 25 boosted models and include its hyperparameters."""
    predictions_df, settings = _run_model_job(spark, data_dir, BOOSTED)
    return predictions_df.withColumn("params", F.lit(json.dumps(settings)))


def study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study as published and return the three models' test metrics."""
    return _run_study(spark, data_dir, AS_PUBLISHED)


def study_end_to_end_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study with data leakage corrected and return the three models' test metrics."""
    return _run_study(spark, data_dir, CORRECTED).drop("n_features")


def leak_effect_on_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each correction, applied in isolation, changes the three tuned models' test metrics."""
    return correction_effects(
        SourceTables.read(spark, data_dir),
        FULL_SEARCHES,
        progress=_get_checkpoint(spark),
    )


def tree_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC of 25 forests and 25 boosted models on each of five folds, and the best of each type."""
    out_dir = new_scratch_path(spark, "search")
    searches = [FULL_SEARCHES[FOREST.name], FULL_SEARCHES[BOOSTED.name]]
    training_sets_job(spark, get_registry_path(spark, data_dir), out_dir)
    return tree_search_job(spark, out_dir, searches, _get_checkpoint(spark)).read_table(
        TREE_SEARCH
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in a logistic model's test ROC AUC when each feature group is removed."""
    features_df = materialize(feature_matrix_corrected(spark, data_dir))
    return ablation_job(
        features_df, feature_groups(CORRECTED), new_scratch_path(spark, "ablation")
    ).read_table(ABLATION)


def _get_checkpoint(spark: SparkSession) -> Progress:
    return get_search_checkpoint(spark, get_process_folder(spark))


def _run_study(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    run = run_study(
        spark,
        data_dir,
        new_scratch_path(spark, "study"),
        study,
        FULL_SEARCHES,
        progress=_get_checkpoint(spark),
    )
    return run.read_table(COMPARISON)


def _fit_coefficients(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    standardized_df, preprocessor = load_standardized_registry(spark, data_dir)
    solution = LOGISTIC.fit(
        materialize_training_rows(standardized_df, LABEL, [STAY]), settings
    )
    coefficients_df = LOGISTIC.named(solution, preprocessor.features).coefficients(
        spark
    )
    return coefficients_df.withColumn("objective", F.lit(solution.objective))


def _fit_untuned_model(sets: TrainingSets, learner: Learner) -> RiskModel:
    return fit_on_train(sets, learner, DEFAULT_HYPERPARAMS[learner.name])


def _untuned_predictions(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    sets = build_preprocessed_splits(load_registry(spark, data_dir), on_train=False)
    return (
        _fit_untuned_model(sets, learner)
        .score_prepared(sets.real())
        .select(STAY, LABEL, "split", "probability", "predicted")
    )


def _run_model_job(
    spark: SparkSession, data_dir: str, learner: Learner
) -> tuple[DataFrame, dict]:
    out_dir = new_scratch_path(spark, learner.name)
    training_sets_job(spark, get_registry_path(spark, data_dir), out_dir)
    run = model_job(
        spark, out_dir, FULL_SEARCHES[learner.name], progress=_get_checkpoint(spark)
    )
    return run.read_table(PREDICTIONS), run.facts["settings"]

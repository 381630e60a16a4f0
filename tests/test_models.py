"""Trained models: held-out accuracy, saving, explaining and tuning."""

import json
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.built_tables import IS_DUPLICATE, ROWS
from tests.support import pairwise_auc
from wardlens.cluster import run_concurrently
from wardlens.errors import UnusableData
from wardlens.models import logistic
from wardlens.models.folds import Folds, assign_folds, materialize_training_rows
from wardlens.models.learners import FOREST, ForestLearner
from wardlens.models.search import Search
from wardlens.plans.study import BOOSTED_SPACE, FOREST_SPACE, FULL_SEARCHES
from wardlens.queries import training
from wardlens.queries.inputs import load_registry
from wardlens.sources.files import Location
from wardlens.sources.stages import Progress


@pytest.fixture(scope="module")
def band(spark):
    """Rows whose class no single split can tell."""
    rows = spark.range(300).selectExpr("id", "id / 300 as x")
    return rows.selectExpr(
        "id",
        "int(x between 0.4 and 0.6) as label",
        "array(x, double(hash(id))) as features",
    )


def test_every_model_query_learns_a_planted_signal_among_odd_rows(
    spark, built_dir, small_trees
):
    copies = load_registry(spark, built_dir).toPandas().stay_id[IS_DUPLICATE]

    def check(query):
        scores = (
            query(spark, built_dir)
            .toPandas()
            .set_index("stay_id", verify_integrity=True)
        )
        assert len(scores) == ROWS and scores.probability.between(0, 1).all()
        assert scores.probability[copies].nunique() == 1
        assert (scores.predicted == (scores.probability >= 0.5)).all()
        test = scores[scores.split == "test"]
        # An area of 1 would mean that the stay length, which gives the outcome away, was used.
        assert (
            0.72 <= pairwise_auc(test.mortality, test.probability) < 0.99
        ), query.__name__

    fits = training.forest_fit, training.boosted_fit
    jobs = (
        training.logistic_model_job,
        training.forest_model_job,
        training.boosted_model_job,
    )
    run_concurrently(spark, [partial(check, query) for query in fits + jobs])


def test_saved_models_are_accurate_and_score_the_same_after_loading(spark, small_dir):
    scores = training.model_save_reload(spark, small_dir).toPandas()
    assert len(scores) == 3 * load_registry(spark, small_dir).count()
    np.testing.assert_allclose(
        scores.probability_before, scores.probability_after, rtol=0, atol=1e-12
    )
    assert scores.probability_after.between(0, 1).all()
    for _, test in scores[scores.split == "test"].groupby("model"):
        assert pairwise_auc(test.mortality, test.probability_after) >= 0.72


def test_shapley_values_of_trained_trees_add_up_to_mllibs_predictions(spark, tiny_dir):
    values = training.trained_tree_attributions(spark, tiny_dir).toPandas()
    rows = values.groupby(["model", "stay_id"])
    assert set(values.model) == {"forest", "boosted"} and set(rows.size()) == {31}
    np.testing.assert_allclose(
        rows.phi.sum() + rows.base_value.first(), rows.model_output.first(), atol=1e-9
    )
    assert (values[values.feature == "prev_dx_unknown_version_count"].phi == 0).all()


def test_cross_validation_scores_every_real_stay_once(spark, small_dir):
    folds = training.leak_free_cross_validation(spark, small_dir).toPandas()
    stays, deaths = (
        load_registry(spark, small_dir).agg(F.count("*"), F.sum("mortality")).first()
    )
    assert folds.n_valid.sum() == stays and set(folds.n_valid + folds.n_train) == {
        stays
    }
    assert folds.n_synthetic.sum() == 4 * (stays - 2 * deaths)
    assert 0.80 <= folds.auc_roc.mean() <= 0.95


def test_a_fit_does_not_depend_on_the_input_layout(band):
    def scores(rows):
        forest = FOREST.fit(
            materialize_training_rows(rows, "label", ["id"]),
            {"numTrees": 5, "maxDepth": 4},
        )
        return sorted(FOREST.score(forest, band).collect())

    assert scores(band) == scores(band.repartition(7))


def test_the_search_finds_the_better_candidate(spark, band):
    candidates = tuple(
        {"numTrees": 1, "maxDepth": depth, "featureSubsetStrategy": "all"}
        for depth in (1, 3)
    )
    result = Search(FOREST, candidates, "auc_roc").run(
        Folds.of(assign_folds(band, "label", ["id"]), "label")
    )
    assert result.best["maxDepth"] == 3
    assert result.to_table(spark).where("is_best").count() == 5


def test_a_stopped_search_goes_on_with_the_unfinished_candidates(
    spark, band, tmp_path, monkeypatch
):
    folds = Folds.of(assign_folds(band, "label", ["id"]), "label")
    fitted = []
    fit = FOREST.fit_instances
    monkeypatch.setattr(
        FOREST,
        "fit_instances",
        lambda rows, settings: fitted.append(settings) or fit(rows, settings),
    )
    first, second = ({"numTrees": 1, "maxDepth": depth} for depth in (1, 2))
    progress = Progress(Location(spark, tmp_path))

    before = Search(FOREST, (first,), "auc_roc").run(folds, progress)
    after = Search(FOREST, (first, second), "auc_roc").run(folds, progress)
    assert fitted == [first] * 5 + [second] * 5
    assert after.fold_scores[0] == before.fold_scores[0]

    other_data = Folds.of(assign_folds(band.where("id > 0"), "label", ["id"]), "label")
    Search(FOREST, (first,), "auc_roc").run(other_data, progress)
    assert fitted[10:] == [first] * 5


def test_the_tree_search_reports_every_fit(spark, tiny_dir, small_trees):
    fits = (
        training.tree_random_search(spark, tiny_dir)
        .toPandas()
        .set_index(["model", "candidate", "fold"])
    )
    assert sorted(fits.index) == [
        (m, c, f) for m in ("boosted", "forest") for c in (1, 2) for f in range(5)
    ]
    candidates = fits.groupby(["model", "candidate"])
    assert (
        set(fits.n_train + fits.n_valid) == set(candidates.n_valid.sum())
        and np.ptp(fits.n_valid) <= 2
    )
    np.testing.assert_allclose(fits.mean_score, candidates.auc_roc.transform("mean"))
    assert (
        fits.is_best
        == (fits.mean_score == fits.groupby("model").mean_score.transform("max"))
    ).all()
    assert (
        set(fits.n_trees) == {20, 6}
        and json.loads(fits.params["forest", 2, 0])["maxDepth"] == 5
    )


@pytest.mark.parametrize(
    "query, models",
    [
        (training.forest_model_job, ["forest"]),
        (training.boosted_model_job, ["boosted"]),
        (training.tree_random_search, ["forest", "boosted"]),
        (training.study_end_to_end, ["logistic", "forest", "boosted"]),
        (training.study_end_to_end_corrected, ["logistic", "forest", "boosted"]),
        (training.leak_effect_on_metrics, ["logistic", "forest", "boosted"]),
    ],
)
def test_no_query_cuts_a_search(spark, tiny_dir, monkeypatch, query, models):
    def report_searches(*arguments, **options):
        for argument in arguments:
            listed = argument.values() if isinstance(argument, dict) else argument
            for search in (
                [argument]
                if isinstance(argument, Search)
                else listed if np.iterable(listed) else []
            ):
                if isinstance(search, Search):
                    sizes[search.learner.name] = len(search.candidates)
        raise InterruptedError

    sizes = {}
    monkeypatch.setattr(training, "training_sets_job", lambda *arguments: None)
    for job in ("model_job", "tree_search_job", "run_study", "correction_effects"):
        monkeypatch.setattr(training, job, report_searches)
    with pytest.raises(InterruptedError):
        query(spark, tiny_dir)
    assert sizes == {model: 12 if model == "logistic" else 25 for model in models}


def test_a_forest_learns_from_a_bounded_number_of_rows(band):
    assert 70 < ForestLearner(max_fit_rows=100).instances(band).count() < 130
    assert FOREST.instances(band).count() == 300


def test_failed_tuning_falls_back_only_where_that_is_configured(spark):
    one_death = spark.range(20).selectExpr(
        "id", "int(id = 0) as label", "array(double(id)) as features"
    )
    folds = Folds.of(assign_folds(one_death, "label", ["id"]), "label")
    result = FULL_SEARCHES["logistic"].run(folds)
    assert (
        result.best == {"c": 1.0, "penalty": "l2"}
        and "classes 0 and 1" in result.failure
    )
    with pytest.raises(UnusableData):
        FULL_SEARCHES["forest"].run(folds)


def test_a_solver_error_makes_the_logistic_search_fall_back(band, monkeypatch):
    def singular(*arguments):
        raise np.linalg.LinAlgError("Singular matrix")

    monkeypatch.setattr(logistic, "_lasso", singular)
    result = FULL_SEARCHES["logistic"].run(
        Folds.of(assign_folds(band, "label", ["id"]), "label")
    )
    assert (
        result.best == {"c": 1.0, "penalty": "l2"} and "Newton step" in result.failure
    )


def test_wide_logistic_models_take_turns_and_end_the_same(band, monkeypatch):
    rows = materialize_training_rows(
        band.withColumn("features", F.slice("features", 1, 1)), "label", ["id"]
    )
    problems = [logistic.Problem(c, "l2") for c in (0.1, 1, 10)]
    scan = logistic._scan
    served = []
    together = logistic.fit_logistic(rows, problems)
    monkeypatch.setattr(logistic, "MAX_TASK_BYTES", 2 * 6 * 8)
    monkeypatch.setattr(
        logistic, "_scan", lambda *given: served.append(len(given[2])) or scan(*given)
    )
    assert logistic.fit_logistic(rows, problems) == together and max(served) == 2


@pytest.mark.parametrize(
    "model, space", [("forest", FOREST_SPACE), ("boosted", BOOSTED_SPACE)]
)
def test_the_default_search_draws_25_distinct_valid_candidates(spark, model, space):
    search = FULL_SEARCHES[model]
    assert len({tuple(candidate.values()) for candidate in search.candidates}) == 25
    for candidate in search.candidates:
        assert all(candidate[name] in values for name, values in space.items())
        search.learner.estimator(**candidate).copy()

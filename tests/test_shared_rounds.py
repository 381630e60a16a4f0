"""Test that gradient boosting candidates differing only in maxIter share one fit per fold."""

import pytest

from tests.support import assert_same_rows
from wardlens.models.folds import Folds, assign_folds
from wardlens.models.learners import BOOSTED
from wardlens.models.search import Search
from wardlens.sources.files import Location
from wardlens.sources.stages import Progress

FAST_BOOSTING_PARAMS = {
    "maxIter": 2,
    "maxDepth": 2,
    "stepSize": 0.2,
    "subsamplingRate": 0.7,
    "featureSubsetStrategy": "0.6",
}
LONG = FAST_BOOSTING_PARAMS | {"maxIter": 4}
OTHER_RATE = FAST_BOOSTING_PARAMS | {"maxIter": 3, "stepSize": 0.1}


@pytest.fixture(scope="module")
def folds(spark):
    df = spark.range(200).selectExpr(
        "id", "array(sin(id), cos(3 * id), sin(7 * id)) as features"
    )
    df = df.selectExpr("*", "int(features[0] + features[1] > cos(11 * id)) as label")
    return Folds.of(assign_folds(df, "label", ["id"], 2), "label", 2)


@pytest.fixture
def fitted_rounds(monkeypatch):
    rounds, original_fit = [], BOOSTED.fit_instances

    def fit_and_record_rounds(instances, params):
        rounds.append(params["maxIter"])
        return original_fit(instances, params)

    monkeypatch.setattr(BOOSTED, "fit_instances", fit_and_record_rounds)
    return rounds


def test_shared_fits_reuse_rounds_and_match_auc_of_separate_fits(folds, fitted_rounds):
    result = Search(BOOSTED, (FAST_BOOSTING_PARAMS, OTHER_RATE, LONG), "auc_roc").run(
        folds
    )
    assert sorted(fitted_rounds) == [3, 3, 4, 4]
    separate_scores = [
        Search(BOOSTED, (params,), "auc_roc").run(folds).fold_scores[0]
        for params in result.candidates
    ]
    assert (
        list(result.fold_scores) == separate_scores
        and len(set(result.mean_scores)) == 3
    )


def test_truncated_ensemble_scores_match_fit_with_fewer_rounds(folds):
    cross_validate = BOOSTED.cross_validator(folds)
    assert_same_rows(
        cross_validate([FAST_BOOSTING_PARAMS, LONG]).filter("candidate = 0"),
        cross_validate([FAST_BOOSTING_PARAMS]),
    )


def test_candidates_sharing_a_fit_are_checkpointed_individually(
    spark, folds, fitted_rounds, tmp_path
):
    checkpoints = Progress(Location(spark, tmp_path))
    initial = Search(BOOSTED, (FAST_BOOSTING_PARAMS, LONG), "auc_roc").run(
        folds, checkpoints
    )
    resumed = Search(
        BOOSTED,
        (FAST_BOOSTING_PARAMS, LONG, FAST_BOOSTING_PARAMS | {"maxIter": 1}),
        "auc_roc",
    ).run(folds, checkpoints)
    assert fitted_rounds == [4, 4, 1, 1]
    assert resumed.fold_scores[:2] == initial.fold_scores

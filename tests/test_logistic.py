"""Test logistic regression against its optimality conditions and against MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pytest import approx

from tests.support import collect_by_key, make_df
from wardlens.errors import UnusableData
from wardlens.models.linear import LinearModel, Term
from wardlens.models.logistic import Problem, fit_logistic
from wardlens.operators.sampling import with_balanced_weights
from wardlens.queries import training
from wardlens.queries.inputs import load_standardized_registry


def make_training_df(spark, x, y):
    return make_df(
        spark,
        "id int, label int, features array<double>",
        zip(range(len(y)), y.tolist(), x.tolist()),
    )


def make_noisy_sample(n_samples=400, n_features=6):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n_samples, n_features))
    return x, (x[:, 0] - x[:, 1] / 2 + rng.logistic(size=n_samples) > 1.5).astype(int)


def assert_optimal(x, y, c, penalty, coefficients, intercept, objective):
    """Assert that the negative loss gradient equals a penalty (sub)gradient and the objective value is correct."""
    coefficients = np.array(coefficients)
    weights = c * len(y) / (2 * np.bincount(y)[y])
    log_odds = x @ coefficients + intercept
    residual = weights * (y - (1 + np.tanh(log_odds / 2)) / 2)
    neg_loss_grad = residual @ x
    if penalty == "l2":
        penalty_value = coefficients @ coefficients / 2
        penalty_grad = coefficients
    else:
        penalty_value = np.abs(coefficients).sum()
        penalty_grad = np.where(
            coefficients, np.sign(coefficients), neg_loss_grad.clip(-1, 1)
        )
    np.testing.assert_allclose(
        [*neg_loss_grad, residual.sum()], [*penalty_grad, 0], atol=1e-4
    )
    assert objective == approx(
        penalty_value + weights @ (np.logaddexp(0, log_odds) - y * log_odds), rel=1e-10
    )


@pytest.mark.parametrize("shape", ["noisy", "degenerate", "separable"])
def test_all_problems_in_shared_scan_converge_to_optimum(spark, shape):
    x, y = make_noisy_sample(*((50, 70) if shape == "separable" else ()))
    if shape == "degenerate":
        x = np.column_stack(
            [
                x,
                x[:, 0],
                x[:, 1] + 1e-6 * x[:, 2],
                np.zeros(len(x)),
                20 * (np.arange(len(x)) == 9),
            ]
        )
    problems = [
        Problem(c, penalty, subset)
        for c in (0.001, 0.1, 100)
        for penalty in ("l1", "l2")
        for subset in (0, 1)
    ]
    train_df = make_training_df(spark, x, y).repartition(11 if shape == "noisy" else 1)
    for problem, fit in zip(
        problems, fit_logistic(train_df, problems, [F.lit(True), F.col("id") >= 10])
    ):
        row_slice = slice(10 * problem.subset, None)
        assert_optimal(
            x[row_slice],
            y[row_slice],
            problem.c,
            problem.penalty,
            fit.coefficients,
            fit.intercept,
            fit.objective,
        )


def test_fit_is_optimal_with_multi_stage_aggregation(spark, monkeypatch):
    monkeypatch.setattr("wardlens.models.logistic._MAX_MERGED_PARTITIONS", 8)
    x, y = make_noisy_sample()
    (fit,) = fit_logistic(
        make_training_df(spark, x, y).repartition(9), [Problem(1, "l2")]
    )
    assert_optimal(x, y, 1, "l2", fit.coefficients, fit.intercept, fit.objective)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_fit_matches_mllib(spark, penalty):
    train_df = make_training_df(spark, *make_noisy_sample()).coalesce(1)
    (fit,) = fit_logistic(train_df, [Problem(0.05, penalty)])
    mllib_model = LogisticRegression(
        regParam=1 / (0.05 * 400),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        weightCol="weight",
    ).fit(
        with_balanced_weights(train_df, "label").withColumn(
            "features", array_to_vector("features")
        )
    )
    assert [*fit.coefficients, fit.intercept] == approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-4
    )


def test_rejects_single_class_input_and_unknown_penalty(spark):
    with pytest.raises(UnusableData, match="classes 0 and 1"):
        fit_logistic(
            make_training_df(spark, np.eye(3), np.zeros(3, int)), [Problem(1, "l2")]
        )
    with pytest.raises(ValueError):
        Problem(1, "elastic")


def test_training_queries_return_optimal_fits(spark, any_dir):
    train_df, preprocessor = load_standardized_registry(spark, any_dir)
    _, y, x = map(np.array, zip(*train_df.collect()))
    for query, c, penalty in (
        (training.logistic_l2_fit, 1, "l2"),
        (training.logistic_l1_fit, 0.01, "l1"),
    ):
        fit = collect_by_key(query(spark, any_dir), "feature")
        coefficients = [fit[name].coefficient for name in preprocessor.features]
        assert_optimal(
            x,
            y,
            c,
            penalty,
            coefficients,
            fit["intercept"].coefficient,
            fit["intercept"].objective,
        )
        assert fit["prev_dx_unknown_version_count"].coefficient == 0


def test_grid_search_marks_one_best_candidate(spark, small_dir):
    scores = training.logistic_grid_search(spark, small_dir).toPandas()
    assert len(scores.drop_duplicates(["c", "penalty", "fold"])) == len(scores) == 60
    np.testing.assert_allclose(
        scores.mean_score,
        scores.groupby(["c", "penalty"]).average_precision.transform("mean"),
    )
    assert list(scores[scores.is_best].mean_score) == [scores.mean_score.max()] * 5
    assert scores.mean_score.max() > 0.45


def test_extreme_inputs_produce_valid_probabilities(spark):
    model = LinearModel(
        (Term("a", 0, 1e-9, 1), Term("b", 0, 1e-9, 1), Term("c", 0, 0, 5)), intercept=0
    )
    df = make_df(
        spark,
        "a double, b double, c double",
        [(1e308, 0, 1), (-1e308, None, 1), (1e308, -1e308, 1)],
    )
    assert [
        (row.probability, row.predicted) for row in model.score(df, []).collect()
    ] == [(1, 1), (0, 0), (0.5, 0)]

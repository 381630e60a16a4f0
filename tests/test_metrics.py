"""Test classification metrics against known values and reference implementations."""

import numpy as np
import pytest
from pytest import approx

from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    pairwise_auc,
    run_sql,
)
from wardlens.operators.metrics import (
    best_thresholds,
    calibration_curve,
    evaluate,
    roc_auc_intervals,
    threshold_counts,
    threshold_metrics,
)
from wardlens.operators.running import estimate_range_bounds, running_totals
from wardlens.queries.evaluation import approx_roc_curve
from wardlens.queries.evaluation_sql import VALID_SCORES_SQL


def test_evaluate_handles_tied_scores_and_single_class_groups(spark):
    pairs = [(0.9, 0), (0.9, 1), (0.7, 1), (0.4, 0), (0.2, 1), (0.1, 0)]
    rows = [(None, score, label, int(score >= 0.5)) for score, label in pairs] + [
        ("all died", 0.2, 1, 0)
    ]
    scored_df = make_df(
        spark, "model string, score double, label int, predicted int", rows
    )
    result = collect_by_key(evaluate(scored_df, ["model"]), "model")
    mixed = result[None]
    one_class = result["all died"]
    assert (mixed.auc_roc, mixed.auc_pr, mixed.average_precision) == approx(
        (0.611111, 0.627778, 0.588889), abs=1e-6
    )
    assert (mixed.tn, mixed.fp, mixed.fn, mixed.tp) == (2, 1, 1, 2)
    assert (one_class.auc_roc, one_class.auc_pr, one_class.precision, one_class.f1) == (
        None,
        None,
        0,
        0,
    )


def test_auc_confidence_interval_and_best_threshold_match_reference(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(2, size=60)
    scores = np.round(labels + rng.normal(size=60), 1)
    rows = [("mixed", *row) for row in zip(scores.tolist(), labels.tolist())] + [
        ("all lived", 0.2, 0)
    ]
    counts_df = threshold_counts(
        make_df(spark, "model string, score double, label int", rows), ["model"]
    )

    concordance = (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    std_error = (
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.mean(axis).size
            for axis in (0, 1)
        )
        ** 0.5
    )
    intervals = collect_by_key(roc_auc_intervals(counts_df, ["model"]), "model")
    assert intervals["mixed"][1:4] == approx(
        (concordance.mean(), std_error, concordance.mean() - 1.959964 * std_error)
    )
    assert set(intervals["all lived"][1:]) == {None}

    f1 = {
        cutoff: 2
        * labels[scores >= cutoff].sum()
        / ((scores >= cutoff).sum() + labels.sum())
        for cutoff in scores
    }
    (best,) = best_thresholds(counts_df, ["model"]).collect()
    assert (best.f1, best.threshold) == max(zip(f1.values(), f1))


def test_calibration_assigns_extreme_scores_to_outer_bins(spark):
    scored_df = make_df(
        spark, "score double, label int", [(0.0, 0), (0.9, 0), (1.0, 1), (-0.5, 0)]
    )
    bins = collect_by_key(calibration_curve(scored_df, []), "bin_no")
    assert bins.keys() == {0, 9}
    assert bins[9][1:] == approx((2, 0.95, 0.5, 0.405))


def test_threshold_metrics_for_known_confusion_matrix(spark):
    df = make_df(
        spark,
        "label int, predicted int, n int",
        [(0, 0, 1448), (0, 1, 597), (1, 0, 143), (1, 1, 332)],
    )
    row = threshold_metrics(df.selectExpr("*", "explode(sequence(1, n))"), []).first()
    metrics = row.accuracy, row.precision, row.recall, row.f1
    assert metrics == approx((0.706349, 0.357374, 0.698947, 0.472934), abs=1e-6)


@pytest.mark.parametrize("bucket_rows", [7, 400])
def test_running_totals_are_independent_of_range_bounds(spark, bucket_rows):
    df = spark.range(1000).selectExpr(
        "nullif(id % 3, 0) as part", "pow(id - 300, 3) as x", "id % 7 as amount"
    )
    range_bounds = estimate_range_bounds(df, "x", bucket_rows)
    amounts = {"running": df.amount}
    assert len(range_bounds) > 1000 // bucket_rows - 3
    assert_same_rows(
        *(
            running_totals(df, ["part"], "x", amounts, bounds)
            for bounds in (range_bounds, [])
        )
    )


def test_auc_for_group_spanning_multiple_buckets(spark):
    n_rows = 600_000
    df = spark.range(n_rows).selectExpr(
        "1 - 1e-12 * id as score", "int(id % 2 = 0) as label", "1 as predicted"
    )
    auc = evaluate(df.selectExpr("*", "'one' as model"), ["model"]).first().auc_roc
    assert auc == approx(0.5 + 1 / n_rows, rel=1e-12)


def test_approx_roc_curve_is_within_tolerance_of_exact_curve(spark, any_dir):
    sql = f"""SELECT model, list(score) AS scores, list(mortality) AS labels FROM ({VALID_SCORES_SQL})
              GROUP BY model HAVING count(DISTINCT mortality) = 2"""
    predictions = {
        row["model"]: (np.array(row["scores"]), np.array(row["labels"]))
        for row in run_sql(sql, any_dir)
    }
    curves = dict(
        list(
            approx_roc_curve(spark, any_dir)
            .orderBy("point_no")
            .toPandas()
            .groupby("model")
        )
    )
    assert curves.keys() == predictions.keys()
    for model, curve in curves.items():
        scores, labels = predictions[model]
        assert list(curve.point_no) == list(range(len(curve))) and len(curve) <= 1001
        assert (np.diff(curve.threshold[1:]) < 0).all()
        for rate, label in ((curve.tpr, 1), (curve.fpr, 0)):
            assert (rate.iloc[0], rate.iloc[-1]) == (0, 1)
            exact_rate = (
                scores[labels == label] >= curve.threshold.to_numpy()[:, None]
            ).mean(axis=1)
            np.testing.assert_allclose(rate, exact_rate, atol=0.002)
        assert curve.auc_roc.iloc[0] == approx(np.trapezoid(curve.tpr, curve.fpr))
        assert curve.auc_roc.iloc[0] == approx(pairwise_auc(labels, scores), abs=0.002)

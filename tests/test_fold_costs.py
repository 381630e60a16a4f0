"""Test that per-fold cross-validation steps do expensive work once, in batches, without changing results."""

import numpy as np
import pytest

from tests.support import INF, NAN, make_df, physical_plan
from wardlens.cluster import materialize
from wardlens.models.logistic import Problem, fit_logistic
from wardlens.operators import ranges
from wardlens.operators.oversampling import smote
from wardlens.operators.preparation import CLIP_QUANTILES, Preprocessor

FEATURES = ["wide", "far", "ties", "flag", "odd", "empty"]


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(11)
    edge_values = rng.choice([NAN, INF, -INF, -0.0, 0.0, 2.5, -7.0], 3000)
    large_values = 1e9 + rng.normal(size=3000)
    flags = np.arange(3000) < 4
    return np.array(
        [
            rng.standard_cauchy(3000),
            large_values,
            rng.integers(0, 4, 3000),
            flags,
            edge_values,
            np.full(3000, NAN),
        ]
    )


@pytest.fixture(scope="module")
def table(spark, columns):
    rows = [*columns.T.tolist(), [None] * len(FEATURES)]
    return materialize(
        make_df(
            spark, ", ".join(f"{name} double" for name in FEATURES), rows
        ).repartition(3)
    )


@pytest.mark.parametrize("max_values", [0, 1_000_000])
def test_column_histograms_give_exact_quantiles_and_moments(table, columns, max_values):
    quantiles = list(CLIP_QUANTILES.values())
    histograms = ranges.build_column_histograms(
        table, FEATURES, ranges.ranks_for_quantiles(quantiles), max_values
    )
    assert list(histograms) == [(col_index,) for col_index in range(5)]
    for (col_index,), histogram in histograms.items():
        values = columns[col_index][np.isfinite(columns[col_index])]
        assert (histogram.n, histogram.missing) == (len(values), 3001 - len(values))
        np.testing.assert_allclose(
            list(map(histogram.quantile, quantiles)),
            np.quantile(values, quantiles),
            rtol=1e-12,
        )
        mean_sq_deviations = (
            histogram.ranges["variance"]
            + (histogram.ranges["average"] - values.mean()) ** 2
        )
        assert np.average(
            mean_sq_deviations, weights=histogram.ranges["size"]
        ) == pytest.approx(values.var())


def test_batch_preprocessing_matches_row_wise_without_higher_order_functions(table):
    preprocessor = Preprocessor.fit(table, FEATURES)
    rows = preprocessor.vectors(
        table.withColumn("expected", preprocessor.vector(table)), ["expected"]
    ).collect()
    assert len(rows) == 3001 and all(row.features == row.expected for row in rows)
    assert "lambdafunction" not in physical_plan(preprocessor.vectors(table, []))


def test_logistic_fit_does_not_rescan_input_every_iteration(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_df = spark.range(400, numPartitions=2).selectExpr(
        "int(id > 300) as label", "array(id / 100) as features"
    )
    (solution,) = fit_logistic(
        train_df.mapInArrow(count_rows, train_df.schema), [Problem(1.0, "l2")]
    )
    assert solution.coefficients[0] > 1 and rows_read.value == 2 * 400


def test_reading_smote_output_does_not_repeat_neighbor_search(spark):
    train_df = spark.range(40).selectExpr(
        "id", "int(id < 8) as label", "array(sqrt(id)) as features"
    )
    balanced_df = smote(train_df, "label", "id")
    assert "InArrow" not in physical_plan(balanced_df) and balanced_df.count() == 64

"""Test nearest-neighbour search and SMOTE oversampling against exact neighbours."""

import logging
from collections import Counter

import numpy as np
import pytest
from hypothesis import settings

from tests.support import assert_same_rows, make_df
from wardlens.operators.oversampling import smote
from wardlens.queries.preparation import (
    approx_minority_neighbours,
    minority_neighbours,
    prepare_training_sets,
    smote_oversample,
)


def brute_force_neighbours(points, k=5):
    rows = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbour_ids = [
            int(idx)
            for idx in np.argsort(distances, kind="stable")[: k + 1]
            if idx != point_id
        ][:k]
        rows += [
            {
                "id": point_id,
                "place": rank,
                "neighbour_id": neighbour_id,
                "distance": float(distances[neighbour_id]),
            }
            for rank, neighbour_id in enumerate(neighbour_ids, start=1)
        ]
    return rows


def make_points_df(spark, points):
    return make_df(
        spark, "id bigint, features array<double>", enumerate(points.tolist())
    )


def make_edge_case_points():
    """Mix Gaussian points, duplicates (a third of rows), a grid with tied distances, a tight cluster and an outlier."""
    rng = np.random.default_rng(1)
    point_groups = [
        rng.normal(size=(300, 4)),
        np.full((300, 4), 0.25),
        rng.integers(0, 3, (200, 4)),
        5 + rng.normal(size=(100, 4)) * 1e-6,
        np.full((1, 4), 1e4),
    ]
    return rng.permutation(np.concatenate(point_groups))


def test_approx_neighbour_search_prunes_cells_within_error_bounds(
    spark, data_root, caplog
):
    input_dir = str(data_root / "sf0.1")
    with caplog.at_level(logging.INFO, "wardlens.operators.neighbours"):
        actual = approx_minority_neighbours(spark, input_dir).toPandas()
    n_probes, n_cells, _ = caplog.records[-1].args
    assert 1 < n_probes < n_cells / 2
    exact = minority_neighbours(spark, input_dir).toPandas()
    assert set(actual.groupby("stay_id").neighbour_id.nunique()) == {5} and len(
        actual
    ) == len(exact)
    assert (
        actual.distance
        <= actual.stay_id.map(exact.groupby("stay_id").distance.max()) + 1e-9
    ).mean() >= 0.8
    assert actual.distance.sum() <= 1.05 * exact.distance.sum()


def test_only_train_split_is_oversampled(spark, tiny_dir):
    rows = prepare_training_sets(spark, tiny_dir).toPandas()
    assert set(rows[rows.copy_no > 0].split) == {"train"}
    mortality_rates = rows.groupby("split").mortality.mean()
    assert (
        mortality_rates["train"] == 0.5
        and max(mortality_rates["test"], mortality_rates["validation"]) < 0.3
    )


def test_smote_interpolates_between_neighbours_and_balances_classes(spark, any_dir):
    rows = sorted(smote_oversample(spark, any_dir).collect())
    assert 2 * sum(row.mortality for row in rows) == len(rows)
    minority = [row for row in rows if row.copy_no == 0 and row.mortality == 1]
    points = np.array([row.features for row in minority])
    indices = {row.stay_id: i for i, row in enumerate(minority)}
    ranks = {
        (row["id"], row["neighbour_id"]): row["place"]
        for row in brute_force_neighbours(points)
    }

    synthetic = [row for row in rows if row.copy_no > 0]
    pairs = [(indices[row.stay_id], indices[row.neighbour_id]) for row in synthetic]
    for row, (base, target) in zip(synthetic, pairs):
        assert 0 <= row.gap < 1
        np.testing.assert_allclose(
            row.features,
            points[base] + row.gap * (points[target] - points[base]),
            atol=1e-12,
        )
    synthetic_counts = Counter(row.stay_id for row in synthetic)
    assert [row.copy_no for row in synthetic] == [
        i + 1 for count in synthetic_counts.values() for i in range(count)
    ]
    assert max(synthetic_counts.values()) - min(synthetic_counts.values()) <= 1
    assert min(Counter(ranks[pair] for pair in pairs).values()) > 0.16 * len(pairs)
    assert abs(np.mean([row.gap for row in synthetic]) - 0.5) < 0.03


@pytest.mark.parametrize("positives, added", [(0, 0), (5, 0), (6, 8), (10, 0), (14, 8)])
def test_smote_requires_six_minority_rows_and_is_deterministic(spark, positives, added):
    df = spark.range(20).selectExpr(
        "id", f"int(id < {positives}) as label", "array(double(id * id)) as features"
    )
    balanced_df = smote(df, "label", "id")
    assert balanced_df.count() == 20 + added
    assert_same_rows(smote(df.repartition(3), "label", "id"), balanced_df)

"""Test feature preprocessing, stratified splits and folds, and training set generation."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pytest import approx

from tests.support import INF, NAN, collect_by_key, make_df, read_report
from wardlens.errors import MissingInput, UnusableData
from wardlens.models.estimators import FeaturePreparer
from wardlens.operators.preparation import (
    Preprocessor,
    column_roles,
    impute_median,
    winsorize,
)
from wardlens.operators.quantiles import approx_quantiles
from wardlens.operators.sampling import (
    class_counts,
    fold_sizes,
    split_sizes,
    stratified_folds,
    stratified_split,
)
from wardlens.plans.study import CORRECTED
from wardlens.plans.training_sets import TrainingSets, training_sets_job
from wardlens.queries import preparation as queries
from wardlens.queries.inputs import load_registry, get_registry_path

CLASS_SIZES = st.dictionaries(st.integers(0, 3), st.integers(1, 10**12), min_size=1)


@pytest.fixture(scope="module")
def five_rows(spark):
    rows = [
        (i, x, 0.1, empty)
        for i, (x, empty) in enumerate(
            zip([1, 2, 3, 10, None], [None, NAN, INF, None, None])
        )
    ]
    return make_df(spark, "id int, x int, constant double, empty double", rows)


def test_preprocessing_steps_match_known_values(spark, five_rows):
    features = ["x", "constant", "empty"]
    assert [
        row.x for row in winsorize(five_rows, features, ["id"]).collect()
    ] == approx([1.03, 2, 3, 9.79, None])
    assert collect_by_key(impute_median(five_rows, features, ["id"]), "id", "feature")[
        4, "x"
    ][2:] == (2.5, True)

    preprocessor = Preprocessor.fit(five_rows, features)
    constant, x = zip(
        *(row.features for row in preprocessor.vectors(five_rows, ["id"]).collect())
    )
    assert preprocessor.features == ["constant", "x"]
    assert set(constant) == {0}
    assert x == approx([-0.841139, -0.531380, -0.212041, 1.956270, -0.371710], abs=1e-6)
    assert Preprocessor.from_table(preprocessor.to_table(spark)) == preprocessor


def test_feature_preparer_supports_pipeline_save_and_load(five_rows, tmp_path):
    pipeline = Pipeline(
        stages=[
            FeaturePreparer(inputCols=["x", "constant", "empty"], outputCol="prepared")
        ]
    )
    pipeline.fit(five_rows).save(f"{tmp_path}/model")
    result_df = PipelineModel.load(f"{tmp_path}/model").transform(
        five_rows.where("id > 2")
    )
    assert result_df.columns == [*five_rows.columns, "prepared"]
    np.testing.assert_allclose(
        [row.prepared for row in result_df.collect()],
        [[0, 1.95627], [0, -0.37171]],
        atol=1e-5,
    )


def test_preprocessor_supports_approx_quantiles(five_rows):
    (rule,) = Preprocessor.fit(five_rows, ["x"], approx_quantiles).rules
    assert (rule.p01, rule.fill_value, rule.p99) == (1, 2, 10)
    assert (rule.n_filled, rule.center, rule.spread) == approx(
        (1, 3.6, np.std([1, 2, 3, 10, 2]))
    )


def test_scaling_params_from_range_moments_match_numpy(spark):
    rng = np.random.default_rng(1)
    columns = {
        "far_from_zero": 1e9 + rng.random(400),
        "overflowing": np.append(
            rng.normal(size=396), [1.7e308, 1.6e308, -1.7e308, -1.6e308]
        ),
        "rare_flag": np.arange(400) == 0.0,
        "sparse": np.where(rng.random(400) < 0.9, NAN, rng.lognormal(0, 3, 400)),
    }
    rows = np.column_stack(list(columns.values())).tolist()
    for rule in Preprocessor.fit(
        make_df(spark, ", ".join(f"{name} double" for name in columns), rows), columns
    ).rules:
        values = columns[rule.feature].astype(float)
        low, median, high = np.nanquantile(values, [0.01, 0.5, 0.99])
        imputed = np.nan_to_num(
            values.clip(low, high) if low < high else values, nan=median
        )
        assert (rule.n_filled, rule.center) == (
            np.isnan(values).sum(),
            approx(imputed.mean(), rel=1e-12),
        )
        assert rule.spread == approx(
            imputed.std(), rel=1e-6 if rule.feature == "far_from_zero" else 1e-12
        )


def test_winsorize_does_not_clip_rare_flag(spark):
    flags_df = spark.range(500).selectExpr("int(id = 0) as flag")
    assert winsorize(flags_df, ["flag"], []).agg(F.sum("flag")).first()[0] == 1


def test_invalid_feature_tables_raise_descriptive_errors(five_rows):
    with pytest.raises(MissingInput, match="died"):
        column_roles(five_rows, "died", [])
    with pytest.raises(UnusableData, match="No feature remains"):
        column_roles(five_rows, "id", ["x", "constant"])
    with pytest.raises(UnusableData, match="No feature remains"):
        impute_median(five_rows, ["empty"], [])
    with pytest.raises(UnusableData, match="no class label"):
        class_counts(five_rows, "x")


def test_split_sizes_for_known_cohort():
    sizes = split_sizes({0: 13628, 1: 3171})
    assert (sizes[0][0], sizes[1][0]) == (9539, 2220)
    assert sorted(zip(sizes[0][1:], sizes[1][1:])) == [(2044, 476), (2045, 475)]


@given(CLASS_SIZES)
def test_split_sizes_are_exact_and_proportional(counts):
    sizes = split_sizes(counts)
    total = sum(counts.values())
    held_out = -(-3 * total // 10)
    assert [sum(split) for split in zip(*sizes.values())] == [
        total - held_out,
        held_out // 2,
        math.ceil(held_out / 2),
    ]
    for label, n_rows in counts.items():
        assert sum(sizes[label]) == n_rows and min(sizes[label]) >= 0
        assert abs(sum(sizes[label][1:]) * total - n_rows * held_out) < total


@given(CLASS_SIZES)
def test_fold_sizes_differ_by_at_most_one(counts):
    sizes = fold_sizes(counts)
    assert {label: sum(fold_counts) for label, fold_counts in sizes.items()} == counts
    for fold_counts in [*sizes.values(), [sum(fold) for fold in zip(*sizes.values())]]:
        assert max(fold_counts) - min(fold_counts) <= 1


@pytest.mark.parametrize("rows, positives", [(1003, 190), (7, 1), (1, 0), (0, 0)])
def test_splits_and_folds_have_expected_sizes_regardless_of_partitioning(
    spark, rows, positives
):
    input_df = spark.range(rows).selectExpr("id", f"int(id < {positives}) as label")

    def collect_assignments(df):
        return stratified_folds(
            stratified_split(df, "label", ["id"]), "label", ["id"]
        ).collect()

    assignments = collect_assignments(input_df)
    counts = class_counts(input_df, "label")
    assert sorted(assignments) == sorted(collect_assignments(input_df.repartition(5)))
    for label in counts:
        actual_sizes = Counter(
            subset
            for row in assignments
            if row.label == label
            for subset in (row.split, row.fold)
        )
        assert [
            actual_sizes[name] for name in ("train", "validation", "test")
        ] == split_sizes(counts)[label]
        assert [actual_sizes[fold] for fold in range(5)] == fold_sizes(counts)[label]


def test_stay_id_split_and_fold_are_uncorrelated(spark, small_dir):
    folds_df = queries.stratified_folds(spark, small_dir).drop("mortality")
    assignments = (
        queries.stratified_split(spark, small_dir).join(folds_df, "stay_id").toPandas()
    )
    correlations = np.corrcoef(
        [assignments.stay_id, assignments.split == "train", assignments.fold]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.08


def test_preprocessing_fitted_on_train_split_matches_pandas(spark, any_dir):
    prepared_long = queries.prepare_train_only(spark, any_dir).toPandas()
    z = prepared_long.pivot(index="stay_id", columns="feature", values="z")
    raw = (
        load_registry(spark, any_dir)
        .toPandas()
        .set_index("stay_id")
        .loc[z.index, z.columns]
        .astype(float)
    )
    raw = raw.where(np.isfinite(raw))
    is_train = prepared_long.groupby("stay_id").split.first() == "train"
    low = raw[is_train].quantile(0.01)
    high = raw[is_train].quantile(0.99)
    clipped = raw.clip(low.where(low < high, -INF), high.where(low < high, INF), axis=1)
    imputed = clipped.fillna(clipped[is_train].median())
    expected = (imputed - imputed[is_train].mean()) / imputed[is_train].std(
        ddof=0
    ).replace(0, 1)
    np.testing.assert_allclose(z, expected, atol=1e-9)


def test_training_sets_job_balances_only_train_split_without_fold_leakage(
    spark, tiny_dir, tmp_path
):
    run = training_sets_job(
        spark, get_registry_path(spark, tiny_dir), tmp_path, CORRECTED
    )
    datasets = TrainingSets.read(run)
    assert run.facts["dropped_features"] == ["sodium_std"]
    assert len(read_report(f"{run.path}/missingness.csv")) == 15
    assert [row["share"] for row in read_report(f"{run.path}/train_balance.csv")][
        2:
    ] == ["0.5", "0.5"]
    assert datasets.real().count() == load_registry(spark, tiny_dir).count()

    train_ids = {
        row.stay_id for row in datasets.split("train").where("copy_no = 0").collect()
    }
    synthetic = datasets.rows.where("copy_no > 0").collect()
    assert synthetic and all(
        row.split == "train" and {row.stay_id, row.neighbour_id} <= train_ids
        for row in synthetic
    )

    folds, held_out_keys = datasets.folds(), []
    for fold in range(folds.count):
        train_rows, held_out_rows = (
            folds.fitted(fold).collect(),
            folds.held_out(fold).collect(),
        )
        assert 2 * sum(row.label for row in train_rows) == len(train_rows)
        assert not {row.stay_id for row in train_rows} & {
            row.stay_id for row in held_out_rows
        }
        held_out_keys += [(row.stay_id, row.copy_no) for row in held_out_rows]
    assert sorted(held_out_keys) == [(stay_id, 0) for stay_id in sorted(train_ids)]


def test_training_sets_job_raises_on_empty_train_split(spark, tmp_path):
    (tmp_path / "features.csv").write_text("stay_id,mortality,age\n1,0,50\n")
    with pytest.raises(UnusableData, match="train set is empty"):
        training_sets_job(spark, tmp_path / "features.csv", tmp_path)

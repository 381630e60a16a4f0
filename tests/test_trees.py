"""Check tree ensemble scores and Shapley values against reference implementations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import INF, NAN, assert_same_rows, collect_by_key, make_df
from wardlens.models.trees import MAX_BLOCK_NODES, TreeEnsembles
from wardlens.operators.relational import to_long
from wardlens.queries import saved_models
from wardlens.queries.inputs import load_registry
from wardlens.sources.schemas import ENSEMBLE_TREES, REGISTRY_FEATURES

FEATURES = ["a", "b", "c", "d", "e", "unused"]


def make_random_tree(rng, depth, cover=10_000, nodes=None):
    """Build a random unbalanced tree that may split on the same feature more than once."""
    nodes = [] if nodes is None else nodes
    nodes.append(node := {"cover": cover})
    if depth == 0 or cover < 2 or rng.random() < 0.15:
        node["leaf_value"] = rng.random()
        return nodes
    node.update(
        feature=str(rng.choice(FEATURES[:-1])), threshold=float(rng.integers(-2, 3))
    )
    left_cover = int(rng.integers(1, cover))
    for side, child_cover in (
        ("left_child", left_cover),
        ("right_child", cover - left_cover),
    ):
        node[side] = len(nodes)
        make_random_tree(rng, depth - 1, child_cover, nodes)
    return nodes


def expected_tree_value(nodes, row, coalition, node_index=0):
    node = nodes[node_index]
    if "leaf_value" in node:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if node["feature"] not in coalition:
        return (
            sum(
                nodes[child]["cover"]
                * expected_tree_value(nodes, row, coalition, child)
                for child in children
            )
            / node["cover"]
        )
    value = row[node["feature"]]
    return expected_tree_value(
        nodes,
        row,
        coalition,
        children[
            value is not None and math.isfinite(value) and value > node["threshold"]
        ],
    )


@pytest.mark.parametrize("max_block_nodes", [MAX_BLOCK_NODES, 60])
def test_scores_and_shapley_values_match_brute_force(spark, max_block_nodes):
    rng = np.random.default_rng(4)
    trees = {
        model: [make_random_tree(rng, depth) for depth in (0, 1, 3, 6, 9)]
        for model in ("forest", "boosted", "x")
    }
    values = [-2, -1, 0, 0.5, 1, 3, None, NAN, INF]
    rows = [
        {"id": n} | {name: values[rng.integers(len(values))] for name in FEATURES}
        for n in range(12)
    ]
    tree_rows = [(model, nodes) for model in trees for nodes in trees[model]]
    trees_df = make_df(
        spark,
        ENSEMBLE_TREES.ddl,
        [(tree_id, *tree) for tree_id, tree in enumerate(tree_rows)],
    )
    stays = make_df(
        spark, "id int, " + ", ".join(f"{name} double" for name in FEATURES), rows
    )

    ensembles = TreeEnsembles(trees_df, FEATURES, max_block_nodes)
    scores = collect_by_key(ensembles.score(stays, ["id"]), "model", "id")
    shapley = collect_by_key(
        ensembles.shapley_values(stays, ["id"]), "model", "id", "feature"
    )
    assert (len(scores), len(shapley)) == (24, 24 * len(FEATURES))
    coalitions = [
        frozenset(c)
        for size in range(7)
        for c in itertools.combinations(FEATURES, size)
    ]
    for (model, aggregate), row in itertools.product(
        {"forest": np.mean, "boosted": np.sum}.items(), rows
    ):
        payoffs = {
            c: aggregate([expected_tree_value(nodes, row, c) for nodes in trees[model]])
            for c in coalitions
        }
        assert scores[model, row["id"]].model_output == approx(
            payoffs[coalitions[-1]], abs=1e-12
        )
        for name in FEATURES:
            phi = sum(
                (payoffs[c | {name}] - payoffs[c]) / (6 * math.comb(5, len(c)))
                for c in coalitions
                if name not in c
            )
            actual = shapley[model, row["id"], name]
            assert (actual.phi, actual.base_value) == approx(
                (phi, payoffs[frozenset()]), abs=1e-12
            )
            assert actual.value == (None if row[name] in (NAN, INF) else row[name])


def test_saved_tree_shapley_values_sum_to_model_output(spark, data_dir):
    grouped = saved_models.tree_shapley_values(spark, data_dir).groupBy(
        "model", "stay_id"
    )
    totals = grouped.agg((F.sum("phi") + F.max("base_value")).alias("model_output"))
    assert_same_rows(
        totals, saved_models.tree_model_scoring(spark, data_dir).select(*totals.columns)
    )


def test_ranking_lists_top_features_by_mean_absolute_shapley_value(spark, tiny_dir):
    linear_shapley = saved_models.linear_shapley_values(spark, tiny_dir).toPandas()
    shapley_by_model = dict(
        list(
            saved_models.tree_shapley_values(spark, tiny_dir)
            .toPandas()
            .groupby("model")
        ),
        logistic=linear_shapley,
    )
    expected = [
        {"model": model, "place": rank, "feature": feature, "importance": importance}
        for model, pdf in shapley_by_model.items()
        for rank, (feature, importance) in enumerate(
            pdf.phi.abs().groupby(pdf.feature).mean().nlargest(20).items(), 1
        )
    ]
    assert_same_rows(saved_models.attribution_ranking(spark, tiny_dir), expected)


def test_dot_plot_rows_include_every_stay_for_top_features_per_model(spark, tiny_dir):
    top_features = saved_models.attribution_ranking(spark, tiny_dir)
    raw_values = to_long(
        load_registry(spark, tiny_dir), REGISTRY_FEATURES, ["stay_id"]
    ).withColumnRenamed("value", "raw_value")
    shapley = saved_models.tree_shapley_values(spark, tiny_dir).join(
        raw_values, ["stay_id", "feature"]
    )
    dot_plot_df = saved_models.tree_attribution_dot_rows(spark, tiny_dir)
    assert_same_rows(
        dot_plot_df,
        shapley.join(top_features, ["model", "feature"]).select(*dot_plot_df.columns),
    )

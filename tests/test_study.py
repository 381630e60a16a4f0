"""End-to-end tests for the study and its CLI. Small search spaces keep the focus on stage orchestration."""

import json
import math
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, collect_by_key, make_df
from wardlens.cli import main
from wardlens.cluster import run_concurrently
from wardlens.models.learners import FOREST
from wardlens.models.search import Search, build_param_grid
from wardlens.plans.cohort import cohort_job
from wardlens.plans.features import build_feature_matrix
from wardlens.plans.study import FULL_SEARCHES, Study
from wardlens.plans.training_sets import build_training_sets
from wardlens.queries import training
from wardlens.queries.evaluation import confusion_counts
from wardlens.sources.stages import Stage, read_stage

SPACES = {
    "logistic": {"c": [0.01, 0.1], "penalty": ["l2"]},
    "forest": {"numTrees": [20], "maxDepth": [2, 4]},
    "boosted": {"maxIter": [4], "maxDepth": [1, 2]},
}
SEARCHES = {
    name: replace(FULL_SEARCHES[name], candidates=build_param_grid(space))
    for name, space in SPACES.items()
}


def test_oversampling_within_folds_changes_selected_forest_depth(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 6))
    rows = zip(
        range(500),
        (x[:, 0] + rng.logistic(size=500) > 2).astype(int).tolist(),
        *x.T.tolist(),
    )
    matrix = make_df(
        spark,
        "stay_id bigint, mortality int, " + ", ".join(f"x{n} double" for n in range(6)),
        rows,
    )
    search = Search(
        FOREST,
        build_param_grid(
            {"numTrees": [3], "maxDepth": [2, 15], "featureSubsetStrategy": ["all"]}
        ),
        "auc_roc",
    )

    def find_best_depth(in_folds):
        return search.run(
            build_training_sets(matrix, Study(oversample_in_folds=in_folds)).folds()
        ).best["maxDepth"]

    assert run_concurrently(
        spark, [partial(find_best_depth, False), partial(find_best_depth, True)]
    ) == [15, 2]


def test_published_and_corrected_studies_reach_expected_auc_on_large_cohort(
    spark, data_root, small_trees
):
    queries = training.study_end_to_end, training.study_end_to_end_corrected
    for comparison in run_concurrently(
        spark, [partial(query, spark, str(data_root / "sf0.1")) for query in queries]
    ):
        rows = collect_by_key(comparison, "model")
        assert set(rows) == {"logistic", "forest", "boosted"}
        assert all(
            row.n_cohort >= 5000 and 0.72 <= row.auc_roc <= 0.95
            for row in rows.values()
        ), rows


def test_cli_commands_write_reports_or_fail_with_error_message(
    spark, tiny_dir, tmp_path, caplog
):
    for command in (
        ["check"],
        ["compare"],
        ["study", "--stage", "cohort", "--preset", "corrected"],
    ):
        assert main([*command, "--input", tiny_dir, "--output", str(tmp_path)]) == 0
    report_names = {path.stem for path in Path(tmp_path).rglob("*.csv")}
    assert {
        "integrity",
        "comparison",
        "calibration",
        "best_thresholds",
        "attrition",
    } <= report_names
    assert (
        main(
            [
                "query",
                "confusion_counts",
                "--input",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        read_stage(spark, tmp_path, "confusion_counts"),
        confusion_counts(spark, tiny_dir),
    )
    assert main(["train", "forest", "--output", str(tmp_path)]) == 1
    assert "Stage 'sets' has no finished output" in caplog.text

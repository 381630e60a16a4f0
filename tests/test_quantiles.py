"""Test exact quantiles against a reference implementation and check the error bounds of sketches."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from tests.support import INF, NAN, collect_by_key, make_df, run_sql
from wardlens.errors import UnusableData
from wardlens.functions.values import finite_or_null
from wardlens.operators import ranges
from wardlens.operators.quantiles import (
    ROWS_PER_TASK,
    approx_quantiles,
    exact_quantiles,
)
from wardlens.queries import events, preparation
from wardlens.queries.events_sql import ALL_EVENTS_SQL
from wardlens.queries.preparation_sql import REGISTRY_LONG_CTE

QUANTILE_LEVELS = {
    "low": 0,
    "p01": 0.01,
    "p07": 0.07,
    "p50": 0.5,
    "p99": 0.99,
    "high": 1,
}


def quantile(values, q):
    """Compute a quantile with exact fractions; NumPy's floating-point index can be off in the 13th digit."""
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(str(q)) * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return float(low + (high - low) * (position % 1))


@pytest.fixture(scope="module")
def awkward(spark):
    """Return finite edge-case values by group, and a DataFrame of them with nulls, NaNs and infinities added."""
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "zeros": [0.0, -0.0, 0.0],
        "narrow": 1e9 + rng.random(3000) / 1000,
        "heavy tie": [7.0] * 900 + list(rng.normal(7, 1e-3, 900)),
        "all scales": rng.choice([-1, 1], 500) * 10.0 ** rng.uniform(-320, 305, 500),
        None: rng.normal(size=101),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [
        (name, value) for name in ("one", "nothing") for value in (None, NAN, INF, -INF)
    ]
    return groups, make_df(spark, "name string, value double", rows)


@pytest.mark.parametrize("task_rows", [ROWS_PER_TASK, 3])
def test_exact_quantiles_for_edge_case_distributions(awkward, task_rows):
    groups, df = awkward
    actual = collect_by_key(
        exact_quantiles(df, ["name"], "value", QUANTILE_LEVELS, task_rows), "name"
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].n == len(values)
        assert actual[name][2:] == approx(
            [quantile(values, q) for q in QUANTILE_LEVELS.values()], rel=1e-13, abs=0
        )


@pytest.mark.parametrize("max_values", [ranges.MAX_FETCHED_VALUES, 3])
def test_histograms_give_exact_quantiles_and_row_counts(awkward, max_values):
    groups, df = awkward
    target_ranks = ranges.ranks_for_quantiles(QUANTILE_LEVELS.values())
    actual = ranges.build_histograms(
        df.fillna("no name"),
        ["name"],
        finite_or_null("value"),
        target_ranks,
        max_values,
    )
    assert len(actual) == len(groups)
    for name, values in groups.items():
        histogram = actual[name or "no name",]
        expected = [quantile(values, q) for q in QUANTILE_LEVELS.values()]
        assert (histogram.n, histogram.missing) == (
            len(values),
            4 if name == "one" else 0,
        )
        assert list(map(histogram.quantile, QUANTILE_LEVELS.values())) == approx(
            expected, rel=1e-13, abs=0
        )


def test_build_histograms_raises_on_too_many_groups(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_FETCHED_RANGES", 10)
    with pytest.raises(UnusableData, match="too many"):
        ranges.build_histograms(
            spark.range(11),
            ["id"],
            finite_or_null("id"),
            ranges.ranks_for_quantiles([0.5]),
        )


def assert_rank_error_is_small(values, q, estimate):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


def test_approx_quantiles_meet_rank_error_bound_across_many_partitions(spark):
    n_rows = 3_000_000
    df = approx_quantiles(
        spark.range(n_rows, numPartitions=300).selectExpr("id", "1 as part"),
        ["part"],
        "id",
        QUANTILE_LEVELS,
    )
    assert df.first()[1:] == approx(
        [n_rows, *(q * n_rows for q in QUANTILE_LEVELS.values())], abs=n_rows / 1000
    )


def test_approx_measurement_quantiles_meet_rank_error_bound(spark, any_dir):
    sql = f"SELECT source, itemid, list(valuenum) AS v FROM ({ALL_EVENTS_SQL}) WHERE isfinite(valuenum) GROUP BY ALL"
    values = {(row["source"], row["itemid"]): row["v"] for row in run_sql(sql, any_dir)}
    estimates = events.approx_measurement_quantiles(spark, any_dir).collect()
    assert len(estimates) == 5 * len(values)
    for row in estimates:
        assert row.n == len(values[row.source, row.itemid])
        assert_rank_error_is_small(
            values[row.source, row.itemid], row.percent / 100, row.estimate
        )


def test_approx_clip_bounds_meet_rank_error_bound(spark, any_dir):
    sql = f"WITH {REGISTRY_LONG_CTE} SELECT feature, list(value) AS v FROM cells WHERE value IS NOT NULL GROUP BY ALL"
    values = {row["feature"]: np.array(row["v"]) for row in run_sql(sql, any_dir)}
    bounds = collect_by_key(preparation.approx_clip_bounds(spark, any_dir), "feature")
    assert bounds.keys() == values.keys()
    for name, row in bounds.items():
        for q, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert_rank_error_is_small(values[name], q, estimate)
        assert (
            row.n_clipped
            == (
                ((values[name] < row.p01) | (values[name] > row.p99))
                & (row.p01 < row.p99)
            ).sum()
        )


def test_approx_item_coverage_is_within_tolerance_of_exact_counts(spark, any_dir):
    sql = f"""SELECT source, itemid, count(*) AS n, count(DISTINCT subject_id) AS s, count(DISTINCT hadm_id) AS a
              FROM ({ALL_EVENTS_SQL}) GROUP BY ALL"""
    estimates = collect_by_key(
        events.approx_item_coverage(spark, any_dir), "source", "itemid"
    )
    for exact in run_sql(sql, any_dir):
        row = estimates.pop((exact["source"], exact["itemid"]))
        assert row.n_rows == exact["n"]
        assert (row.approx_subjects, row.approx_admissions) == approx(
            (exact["s"], exact["a"]), rel=0.05, abs=2
        )
    assert not estimates

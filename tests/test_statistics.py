"""Check significance tests, the baseline table and distributions against reference values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import NAN, make_df, read_report
from wardlens.plans.description import description_job


def compute_p_values(spark, p_value_fn, statistics, dof):
    stats_df = make_df(
        spark,
        "statistic double, df double",
        [(statistic, float(dof)) for statistic in statistics],
    )
    return [
        row[0]
        for row in stats_df.select(
            p_value_fn(F.col("statistic"), F.col("df"))
        ).collect()
    ]


@pytest.fixture(scope="module")
def odd_features(spark):
    columns = {
        "label": [0, 0, 0, 0, 0, 0, 1, 1],
        "spread out": [1, 2, 3, 4, 5, 6, 9, 13],
        "one.sided": [1, 2, 3, 4, 5, 6, None, NAN],
        "flag": [0, 0, 0, 1, None, -0.0, 1, 1],
        "signed": [-1, -1, None, 3, 3, 3, -1, None],
        "constant": [1] * 8,
        "empty": [None] * 8,
    }
    ddl = ", ".join(
        f"`{name}` {'int' if name == 'label' else 'double'}" for name in columns
    )
    return make_df(spark, ddl, zip(*columns.values())), list(columns)[1:]


def test_description_job_writes_reports_from_csv_feature_file(spark, tmp_path):
    lines = "".join(
        f"{n},{n % 4 == 0},{20 + n},{n % 2},{70 + n % 9},\n" for n in range(40)
    )
    (tmp_path / "features.csv").write_text(
        f"stay_id,mortality,age,gender_numeric,heart_rate_mean,bmi\n{lines}"
    )
    run = description_job(spark, tmp_path / "features.csv", tmp_path)
    group_sizes, age_row, *_ = read_report(f"{run.path}/table_one.csv")
    assert group_sizes["Non-survivors (1) (N=10)"] == "10 (25.0%)"
    assert (age_row["Characteristic"], age_row["Overall (N=40)"]) == (
        "age",
        "39.50 ± 11.69",
    )
    expected_features = dict(
        histograms="age",
        densities="age",
        level_counts="gender_numeric",
        box_statistics="heart_rate_mean",
    )
    for report, feature in expected_features.items():
        assert feature in {
            row["feature"] for row in read_report(f"{run.path}/{report}.csv")
        }

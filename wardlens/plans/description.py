"""Descriptive statistics for survivors and non-survivors: the baseline characteristics table and chart data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize_summary
from wardlens.functions.values import quoted
from wardlens.operators.comparison import format_table_one, level_counts, table_one
from wardlens.operators.distributions import box_statistics, trim_extremes
from wardlens.operators.preparation import get_candidate_features
from wardlens.operators.sampling import class_counts
from wardlens.plans.study import (
    BAR_FEATURES,
    BOX_FEATURES,
    CLASS_NAMES,
    HISTOGRAM_FEATURES,
    LABEL,
    NON_FEATURE_COLUMNS,
    BASELINE_EXCLUDED_SUFFIXES,
)
from wardlens.sources.csv_files import write_report
from wardlens.sources.stages import Run, Stage
from wardlens.sources.tables import read_feature_file

DESCRIPTION = "description"
TABLE_ONE = "table_one"


def get_model_features(features_df: DataFrame) -> list[str]:
    """Return the columns of a feature table that can be used as model inputs."""
    return get_candidate_features(features_df, LABEL, NON_FEATURE_COLUMNS)


def to_nine_decimals(features_df: DataFrame) -> DataFrame:
    """Round doubles to nine decimals to remove summation-order noise, so that equal means compare equal."""

    def build_round_expr(name: str) -> str:
        # Larger doubles have no precision beyond the ninth decimal place.
        return f"if(abs({name}) < 8e6, rint({name} * 1e9) / 1e9, {name}) as {name}"

    exprs = (
        build_round_expr(quoted(name)) if dtype == "double" else quoted(name)
        for name, dtype in features_df.dtypes
    )
    return features_df.selectExpr(*exprs)


def build_baseline_table(features_df: DataFrame) -> DataFrame:
    """Build the unformatted baseline characteristics table from a feature table."""
    features = [
        name
        for name in get_model_features(features_df)
        if not name.endswith(BASELINE_EXCLUDED_SUFFIXES)
    ]
    return table_one(features_df, features, LABEL)


def write_baseline_table(
    features_df: DataFrame, baseline_df: DataFrame, path: str
) -> DataFrame:
    """Write the output of :func:`build_baseline_table` as a single formatted CSV file and return its rows."""
    formatted_df = format_table_one(
        baseline_df, class_counts(features_df, LABEL), CLASS_NAMES
    )
    report = materialize_summary(
        formatted_df.withColumnsRenamed(
            {"class_0": "survivors", "class_1": "non_survivors"}
        )
    )
    write_report(report, path, order_by=["row_no"], hide=["row_no"], header=False)
    return report


def description_job(
    spark: SparkSession, feature_file: str, out_dir: str, resume: bool = False
) -> Run:
    """Write ``table_one`` as a table and CSV, plus CSVs of histograms, densities, level counts and box plot statistics."""
    source_df = read_feature_file(spark, feature_file)
    features = get_model_features(source_df)
    features_df = to_nine_decimals(source_df).withColumn(
        LABEL, F.col(LABEL).cast("int")
    )

    def filter_available(*names: str) -> list[str]:
        return [name for name in names if name in features]

    def write_table_one(run: Run) -> None:
        baseline_df = run.write_table(TABLE_ONE, build_baseline_table(features_df))
        write_baseline_table(features_df, baseline_df, f"{run.path}/{TABLE_ONE}.csv")

    def write_distributions(run: Run) -> None:
        trimmed = trim_extremes(
            features_df, filter_available(*HISTOGRAM_FEATURES), LABEL
        )
        run.write_report(
            "histograms", trimmed.histogram(), ["feature", LABEL, "bin_no"]
        )
        run.write_report("densities", trimmed.density(), ["feature", LABEL, "point_no"])

    def write_level_counts(run: Run) -> None:
        counts = level_counts(
            features_df, filter_available(*BAR_FEATURES, *HISTOGRAM_FEATURES), LABEL
        )
        run.write_report("level_counts", counts, ["feature", "level", LABEL])

    def write_box_statistics(run: Run) -> None:
        run.write_report(
            "box_statistics",
            box_statistics(features_df, filter_available(*BOX_FEATURES), LABEL),
            ["feature", LABEL],
        )

    def build(run: Run) -> None:
        writers = (
            write_table_one,
            write_distributions,
            write_level_counts,
            write_box_statistics,
        )
        run_concurrently(spark, [partial(write, run) for write in writers])

    return Stage(spark, out_dir, DESCRIPTION).produce(
        build, {"features": str(feature_file)}, resume
    )

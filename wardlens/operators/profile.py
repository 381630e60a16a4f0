"""Data profiling: missing values, cardinality, feature types and item coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.cluster import estimate_num_tasks
from wardlens.functions.values import finite_or_null, quoted
from wardlens.functions.vectors import name_at
from wardlens.operators.relational import (
    create_feature_names_df,
    join_hot_keys,
    union_by_name,
    to_long,
)

BINARY = "binary"
CATEGORICAL = "categorical"
CONTINUOUS = "continuous"
MAX_LEVELS = 5

# 2^15 registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15
_FLOAT_TYPES = ("double", "float")


def infer_feature_kind(
    n_distinct: Column, min_value: Column, max_value: Column
) -> Column:
    """Classify as binary (exactly 0 and 1), continuous (over :data:`MAX_LEVELS` distinct values) or categorical."""
    return (
        F.when((n_distinct == 2) & (min_value == 0) & (max_value == 1), BINARY)
        .when(n_distinct > MAX_LEVELS, CONTINUOUS)
        .otherwise(CATEGORICAL)
    )


def distinct_lower_bound(value: Column) -> Column:
    """Build an aggregate that computes a lower bound on the distinct count using a 64-bit bitmap.

    Each value hashes to one bit. This separates nearly all continuous features from low-cardinality ones
    without shuffling their values; only the rest need an exact count.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(value + 0.0), F.lit(64))
    )
    return F.bit_count(F.bit_or(F.when(value.isNotNull(), bit).otherwise(0)))


def find_low_cardinality_features(
    df: DataFrame, features: Sequence[str], max_levels: int = MAX_LEVELS
) -> list[str]:
    """Return all features with at most ``max_levels`` distinct finite values, with occasional false positives."""
    bounds = (
        to_long(df, features)
        .groupBy("position")
        .agg(distinct_lower_bound(F.col("value")).alias("at_least"))
    )
    high_cardinality = {
        row.position for row in bounds.filter(F.col("at_least") > max_levels).collect()
    }
    return [
        name
        for position, name in enumerate(features)
        if position not in high_cardinality
    ]


def mode_from_counts(payload: Column, value: Column, count: Column) -> Column:
    """Aggregate value counts to the ``payload`` of the most frequent non-null value (the smallest on ties)."""
    return F.min_by(payload, F.when(value.isNotNull(), F.struct(-count, value)))


def classify_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's kind and the count, exact distinct count, range and mode of its finite values."""
    counts = (
        to_long(df, features)
        .dropna(subset="value")
        .groupBy("position", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    summary = counts.groupBy("position").agg(
        F.sum(count).alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        mode_from_counts(value, value, count).alias("mode_value"),
        F.max(count).alias("mode_count"),
    )
    stat_cols = summary.columns[1:]
    feature_stats = summary.withColumn("feature", name_at("position", features))
    all_features_df = create_feature_names_df(df.sparkSession, features).join(
        feature_stats, "feature", "left"
    )
    kind = infer_feature_kind(
        F.col("n_distinct"), F.col("min_value"), F.col("max_value")
    )
    return all_features_df.select("feature", kind.alias("kind"), *stat_cols).fillna(
        0, ["n_values", "n_distinct", "mode_count"]
    )


def count_valid_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` and ``n_values`` (excluding null and non-finite values) per ``column_name``, of any type."""
    types = dict(df.dtypes)
    count_exprs = (
        (
            f"count_if(abs({quoted(name)}) < double('inf'))"
            if types[name] in _FLOAT_TYPES
            else f"count({quoted(name)})"
        )
        for name in columns
    )
    totals = df.selectExpr(
        "count(*) as n_rows", f"array({', '.join(count_exprs)}) as counts"
    )
    exploded_df = totals.select(
        "n_rows", F.posexplode("counts").alias("position", "n_values")
    )
    return exploded_df.select(
        name_at("position", columns).alias("column_name"), "n_rows", "n_values"
    )


def missingness(df: DataFrame, features: Sequence[str], top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` features by missing count, along with the total missing count across all features."""
    counts = count_valid_values(df, features)
    missing_counts = counts.selectExpr(
        "column_name as feature", "n_rows", "n_rows - n_values as n_missing"
    )
    rank_window = Window.orderBy(F.desc("n_missing"), "feature")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = missing_counts.select(
        F.row_number().over(rank_window).alias("place"),
        "feature",
        "n_missing",
        F.try_divide("n_missing", "n_rows").alias("share_missing"),
        F.sum("n_missing").over(unbounded_window).alias("total_missing"),
    )
    return ranked_df.filter(F.col("place") <= top_n)


def column_profile(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` (null, NaN or empty string) and exact non-missing ``n_distinct`` per column.

    Each column is scanned and aggregated separately, so use a columnar source. Multiple distinct counts in one
    aggregation would shuffle every value in a row as wide as the table.
    """

    def profile_column(name: str, data_type: str) -> DataFrame:
        value = quoted(name)
        if data_type in _FLOAT_TYPES:
            value = f"nanvl({value}, null)"
        elif data_type == "string":
            value = f"nullif({value}, '')"
        return (
            df.groupBy(F.expr(value).alias("value"))
            .count()
            .selectExpr(
                "coalesce(sum(count), 0) as n_rows",
                "coalesce(sum(count) filter (where value is null), 0) as n_missing",
                "count(value) as n_distinct",
            )
            .select(F.lit(name).alias("column_name"), "*")
        )

    return union_by_name(profile_column(*column) for column in df.dtypes)


def coverage(
    events: DataFrame,
    groups: Sequence[str],
    value: str,
    distinct_cols: Mapping[str, str],
    members: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and the exact distinct count of each ID column per group.

    ``distinct_cols`` maps output names to ID columns. ``members``, a table with a subset of those IDs, filters the
    events; it is joined after pre-aggregating them by group and IDs. The IDs are then deduplicated with a
    partition count that scales with the number of events, which bounds the data per task.
    """
    id_cols = list(dict.fromkeys(distinct_cols.values()))
    counts = {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(finite_or_null(value).isNull()),
    }
    counts_by_id = events.groupBy(*groups, *id_cols).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    if members is not None:
        counts_by_id = join_hot_keys(counts_by_id, members.distinct(), members.columns)
    sums = [F.sum(name).alias(name) for name in counts]

    def build_id_struct(id_col: str) -> Column:
        """Build a struct with all other IDs null. Only the first ID carries the counts, to avoid double counting."""
        masked_ids = (
            F.when(F.lit(name == id_col), F.col(name)).alias(name) for name in id_cols
        )
        return F.struct(
            *masked_ids,
            *((F.col(name) * int(id_col == id_cols[0])).alias(name) for name in counts),
        )

    if id_cols:
        exploded_df = counts_by_id.select(
            *groups, F.inline(F.array(*map(build_id_struct, id_cols)))
        )
        num_partitions = estimate_num_tasks(events.sparkSession, events.count())
        counts_by_id = (
            exploded_df.repartition(num_partitions, *groups, *id_cols)
            .groupBy(*groups, *id_cols)
            .agg(*sums)
        )
    return counts_by_id.groupBy(*groups).agg(
        *sums, *(F.count(id_col).alias(name) for name, id_col in distinct_cols.items())
    )


def approx_coverage(
    events: DataFrame, groups: Sequence[str], distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog distinct count of each ID column per group. Only sketches are shuffled."""
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(id_col, _SKETCH_BITS)).alias(name)
        for name, id_col in distinct_cols.items()
    )
    return events.groupBy(*groups).agg(F.count("*").alias("n_rows"), *estimates)

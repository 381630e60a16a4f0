"""Feature preprocessing: clipping, imputation and scaling.

These steps need the exact median and the population standard deviation, so MLlib is not used: its
``Imputer`` approximates the median and its ``StandardScaler`` divides by the sample standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from wardlens.cluster import create_local_table, materialize_summary
from wardlens.errors import UnusableData
from wardlens.functions.values import nested_literal, is_finite, quoted
from wardlens.functions.vectors import from_matrix, name_at, to_matrix, assemble_vector
from wardlens.operators.profile import count_valid_values
from wardlens.operators.quantiles import QuantilesFn, approx_quantiles
from wardlens.operators.ranges import (
    RangeHistogram,
    ranks_for_quantiles,
    build_histograms_from_splits,
    build_column_histograms,
)
from wardlens.operators.relational import to_long
from wardlens.sources.schemas import require_columns

CLIP_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

_RULE_SCHEMA = (
    "feature string, p01 double, p99 double, clipped boolean, "
    "fill_value double, n_filled bigint, center double, spread double"
)
_RULE_PARAMS = ("p01", "p99", "fill_value", "center", "spread")


@dataclass(frozen=True)
class FeatureRule:
    """Preprocessing parameters for one feature. Equal percentiles disable clipping, preserving sparse binary flags."""

    feature: str
    p01: float
    p99: float
    clipped: bool
    fill_value: float
    n_filled: int
    center: float
    spread: float

    @classmethod
    def learn(
        cls,
        feature: str,
        histogram: RangeHistogram,
        p01: float,
        median: float,
        p99: float,
    ) -> FeatureRule:
        """Fit a rule from a feature's histogram and percentiles.

        No range in ``histogram`` may span a clip bound, so that the per-range moments combine into the moments
        of the clipped and imputed values. Clipping does not change the median.
        """
        bounds = (p01, p99) if p01 < p99 else (-math.inf, math.inf)
        low, high = (
            np.append(histogram.ranges[edge].clip(*bounds), median)
            for edge in ("low", "high")
        )
        if low.min() == high.max():
            return cls(feature, p01, p99, False, median, histogram.missing, median, 1.0)
        sizes = np.append(histogram.ranges["size"], histogram.missing)
        means = np.append(histogram.ranges["average"], median).clip(low, high)
        variances = np.where(low < high, np.append(histogram.ranges["variance"], 0), 0)
        mean = float(np.average(means, weights=sizes))
        stddev = math.sqrt(np.average(variances + (means - mean) ** 2, weights=sizes))
        return cls(
            feature, p01, p99, p01 < p99, median, histogram.missing, mean, stddev or 1.0
        )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted rules, sorted by feature name, that apply the training-time preprocessing to any DataFrame."""

    rules: tuple[FeatureRule, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        quantiles_fn: QuantilesFn | None = None,
    ) -> Preprocessor:
        """Fit rules that clip to the 1st and 99th percentiles, impute the median, and standardize.

        All-missing features are dropped, and constant features map to 0. Scaling statistics come from the same
        scans as the exact percentiles. With ``approx_quantiles``, fitting takes two scans at any table size.
        """
        features, group_cols = sorted(features), ["position"]
        if quantiles_fn is None:
            histograms = build_column_histograms(
                df, features, ranks_for_quantiles(CLIP_QUANTILES.values())
            )
            percentiles = {
                pos: map(hist.quantile, CLIP_QUANTILES.values())
                for (pos,), hist in histograms.items()
            }
        else:
            long_df = to_long(df, features)
            quantiles_df = materialize_summary(
                quantiles_fn(long_df, group_cols, "value", CLIP_QUANTILES).select(
                    *group_cols, *CLIP_QUANTILES
                )
            )
            histograms = build_histograms_from_splits(
                long_df.join(quantiles_df, group_cols),
                group_cols,
                [F.col("p01"), F.col("p99")],
            )
            percentiles = {pos: bounds for pos, *bounds in quantiles_df.collect()}
        rules = (
            FeatureRule.learn(features[pos], hist, *percentiles[pos])
            for (pos,), hist in histograms.items()
        )
        return cls(tuple(rules))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Preprocessor:
        """Load a preprocessor from the output of :meth:`to_table`."""
        rules = (FeatureRule(**row.asDict()) for row in rules_df.collect())
        return cls(tuple(sorted(rules, key=lambda rule: rule.feature)))

    @property
    def features(self) -> list[str]:
        """Names of the retained features, in feature vector order."""
        return [rule.feature for rule in self.rules]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per rule."""
        return create_local_table(
            spark, _RULE_SCHEMA, map(astuple, self.rules)
        ).coalesce(1)

    def vector(self, df: DataFrame) -> Column:
        """Build an array column of the preprocessed features of ``df``, with no null elements."""
        require_columns(df.columns, self.features, "The table to prepare")
        return F.zip_with(
            assemble_vector(self.features),
            _rules_to_literal(self.rules),
            _preprocess_value,
        )

    def vectors(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and each row's :meth:`vector` as ``features``.

        Rows are processed in Arrow batches, since Spark would interpret the expression element by element.
        """
        require_columns(df.columns, self.features, "The table to prepare")
        rules = list(map(_with_effective_bounds, self.rules))
        low, high, fill_value, mean, stddev = (
            np.array([getattr(rule, name) for rule in rules]) for name in _RULE_PARAMS
        )

        def preprocess_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                *passthrough, raw_features = batch.columns
                values = to_matrix(raw_features)
                cleaned = np.where(
                    np.isfinite(values), values.clip(low, high), fill_value
                )
                yield pa.record_batch(
                    [*passthrough, from_matrix((cleaned - mean) / stddev)],
                    names=batch.schema.names,
                )

        assembled_df = df.select(
            *keep_cols, assemble_vector(self.features).alias("features")
        )
        return assembled_df.mapInArrow(preprocess_batches, assembled_df.schema)

    def cells(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``feature`` and the preprocessed value ``z`` per input row and retained feature."""
        require_columns(df.columns, self.features, "The table to prepare")
        z = _preprocess_value(F.col("value"), F.col("rule"))
        return _unpivot_with_rules(df, self.rules, keep_cols).select(
            *keep_cols, "feature", z.alias("z")
        )


def require_features(features: list) -> list:
    """Return a per-feature list unchanged, or raise ``UnusableData`` if it is empty."""
    if not features:
        raise UnusableData(
            "No feature remains: every candidate column is excluded or has no values."
        )
    return features


def get_candidate_features(
    df: DataFrame, label: str, excluded: Collection[str]
) -> list[str]:
    """Return the numeric and boolean columns that are neither the label nor excluded."""
    require_columns(df.columns, [label], "The feature table")
    return require_features(
        [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (NumericType, BooleanType))
            and field.name not in (label, *excluded)
        ]
    )


def column_roles(df: DataFrame, label: str, excluded: Collection[str]) -> DataFrame:
    """Return each column's ``role`` in the model (label, excluded, empty or feature) and its ``n_values``."""
    name = F.col("column_name")
    role = (
        F.when(name == label, "label")
        .when(~name.isin(get_candidate_features(df, label, excluded)), "excluded")
        .when(F.col("n_values") == 0, "empty")
        .otherwise("feature")
    )
    roles = materialize_summary(
        count_valid_values(df, df.columns).select(name, role.alias("role"), "n_values")
    )
    require_features(roles.filter(F.col("role") == "feature").take(1))
    return roles


def winsorize(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and each feature as a double clipped to its 1st and 99th percentiles, preserving nulls."""
    rules = {
        rule.feature: rule
        for rule in Preprocessor.fit(df, features).rules
        if rule.clipped
    }

    def build_clip_expr(name: str) -> str:
        value = f"double({quoted(name)})"
        clipped = (
            f"least(greatest({value}, {rules[name].p01}D), {rules[name].p99}D)"
            if name in rules
            else value
        )
        return f"if(abs({value}) < double('inf'), {clipped}, null) as {quoted(name)}"

    return df.selectExpr(*keep_cols, *map(build_clip_expr, features))


def impute_median(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the features and impute missing values with the median, dropping all-missing features."""
    rules = require_features(list(Preprocessor.fit(df, features).rules))
    return _unpivot_with_rules(df, rules, keep_cols).select(
        *keep_cols,
        "feature",
        F.coalesce("value", "rule.fill_value").alias("filled_value"),
        F.col("value").isNull().alias("imputed"),
    )


def approx_clip_bounds(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the clip bounds and median of each non-empty feature, with an exact count of out-of-bounds values."""
    long_df = to_long(df, features)
    bounds = materialize_summary(
        approx_quantiles(long_df, ["position"], "value", CLIP_QUANTILES)
    )
    low, high = F.col("p01"), F.col("p99")
    outliers = long_df.join(bounds, "position").filter(
        (low < high) & ~F.col("value").between(low, high)
    )
    return bounds.join(outliers.groupBy("position").count(), "position", "left").select(
        name_at("position", features).alias("feature"),
        "n",
        *CLIP_QUANTILES,
        F.coalesce("count", F.lit(0)).alias("n_clipped"),
    )


def _with_effective_bounds(rule: FeatureRule) -> FeatureRule:
    """Return the rule, with infinite bounds if clipping is disabled."""
    return rule if rule.clipped else replace(rule, p01=-math.inf, p99=math.inf)


def _rules_to_literal(rules: Sequence[FeatureRule]) -> Column:
    """Build an array literal of preprocessing parameters, indexed by feature position."""
    params = [asdict(_with_effective_bounds(rule)) for rule in rules]
    return nested_literal(
        params,
        "array<struct<p01 double, p99 double, fill_value double, center double, spread double>>",
    )


def _unpivot_with_rules(
    df: DataFrame, rules: Sequence[FeatureRule], keep_cols: Sequence[str] = ()
) -> DataFrame:
    long_df = to_long(df, [rule.feature for rule in rules], keep_cols)
    return long_df.withColumn("rule", F.get(_rules_to_literal(rules), "position"))


def _preprocess_value(value: Column, rule: Column) -> Column:
    cleaned = F.when(
        is_finite(value), F.least(F.greatest(value, rule["p01"]), rule["p99"])
    ).otherwise(rule["fill_value"])
    return (cleaned - rule["center"]) / rule["spread"]

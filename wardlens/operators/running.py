"""Running totals over groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.values import SEED
from wardlens.operators.relational import null_safe_join

ROWS_PER_BUCKET = 200_000

_MAX_BUCKETS = 50_000
_SAMPLE_PER_BUCKET = 32


def estimate_range_bounds(
    df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> list[float]:
    """Estimate ascending bounds that split a finite column into similarly sized buckets, using a bounded sample."""
    row_count = df.count()
    n_buckets = min(math.ceil(row_count / rows_per_bucket), _MAX_BUCKETS)
    if n_buckets <= 1:
        return []
    sample_size = n_buckets * _SAMPLE_PER_BUCKET
    sample = (
        df.select(column)
        .sample(min(sample_size / row_count, 1.0), SEED)
        .limit(2 * sample_size)
        .toArrow()[column]
        .to_numpy()
    )
    return np.unique(
        np.quantile(sample, np.arange(1, n_buckets) / n_buckets, method="lower") + 0.0
    ).tolist()


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    amounts: Mapping[str, Column],
    bounds: Sequence[float],
) -> DataFrame:
    """Compute the cumulative sum of each amount per group, in descending order of ``order_col``.

    Adds ``<name>`` (the running total) and ``<name>_total`` (the group total). Rows are bucketed by
    ``bounds``; each window covers one bucket and is offset by the sum of the higher buckets. The choice of
    bounds does not affect the result; use :func:`estimate_range_bounds` for evenly sized tasks.
    """
    amounts_df = df.withColumns(dict(amounts))
    group_window = Window.partitionBy(*group_cols)
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in amounts}
    if not bounds:
        return amounts_df.withColumns(
            totals | _cumulative_sums(amounts, group_cols, order_col)
        )

    amounts_df = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=order_col, outputCol="_bucket"
    ).transform(amounts_df)
    bucket_keys = [*group_cols, "_bucket"]
    offsets = {
        f"_{name}_offset": total - F.col(name)
        for name, total in _cumulative_sums(amounts, group_cols, "_bucket").items()
    }
    buckets_df = amounts_df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    buckets_df = buckets_df.withColumns(totals | offsets).drop(*amounts)
    return (
        null_safe_join(
            amounts_df.withColumns(_cumulative_sums(amounts, bucket_keys, order_col)),
            buckets_df,
            bucket_keys,
        )
        .withColumns({name: F.col(name) + F.col(f"_{name}_offset") for name in amounts})
        .drop("_bucket", *offsets)
    )


def _cumulative_sums(
    columns: Iterable[str], partition_cols: Sequence[str], order_col: str
) -> dict[str, Column]:
    descending_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
    cumulative_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {name: F.sum(name).over(cumulative_window) for name in columns}

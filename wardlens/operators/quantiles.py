"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. The exact functions here instead
iteratively refine value ranges (see :mod:`wardlens.operators.ranges`), usually in two scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.cluster import create_local_table, materialize_summary
from wardlens.functions.values import finite_or_null
from wardlens.operators.ranges import (
    ranks_for_quantiles,
    build_histograms,
    split,
    aggregate_ranges,
    with_bands,
)

ROWS_PER_TASK = 2_000_000

_SKETCH_SIZE = 8192
_MERGE_BUCKETS = 256

RanksFn = Callable[[Column], Column]
QuantilesFn = Callable[[DataFrame, Sequence[str], str, Mapping[str, float]], DataFrame]


def order_statistics(
    df: DataFrame,
    groups: Sequence[str],
    value: Column,
    ranks_fn: RanksFn,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the values at the requested ranks, as one ``(groups, n, rank, value)`` row per rank.

    ``value`` must be a finite double or an integer; nulls are skipped. ``ranks_fn`` maps a group's size ``n`` to
    an array of zero-based positions in ascending sort order, and may also reference the group columns. No task
    sorts more than ``rows_per_task`` values from one range.
    """
    values = with_bands(df, groups, value).dropna(subset="value")
    bands = aggregate_ranges(values, [*groups, "band"]).withColumns(
        {"n": F.sum("size").over(Window.partitionBy(*groups)), "below": F.lit(0)}
    )
    ranges = _filter_ranges_by_rank(bands, groups, ranks_fn)
    needs_split = F.col("low") < F.col("high")
    is_oversized = F.col("size") > rows_per_task
    while True:
        ranges = materialize_summary(ranges)
        is_last_pass = ranges.filter(needs_split & is_oversized).isEmpty()
        parents = (
            ranges.filter(needs_split)
            .withColumn("crowded", is_oversized)
            .drop("size", "ranks")
        )
        subranges = _filter_ranges_by_rank(
            split(values, parents, groups), [*groups, "parent"], ranks_fn
        ).drop("parent")
        ranges = ranges.filter(~needs_split).unionByName(subranges)
        if is_last_pass:
            return ranges.select(
                *groups,
                "n",
                F.explode("ranks").alias("rank"),
                F.col("low").alias("value"),
            )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    shares: Mapping[str, float],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the count ``n`` and exact quantiles of each group's finite values, omitting groups with none.

    ``shares`` maps output column names to probabilities. The quantile for ``p`` is linearly interpolated at
    position ``p * (n - 1)`` of the sorted values. Scales to any number of groups.
    """

    def get_position(probability: float, n: Column) -> Column:
        # Use decimal arithmetic so that a position such as 0.07 * 100 is an exact integer.
        return F.lit(Decimal(str(probability))) * (n - 1)

    def get_ranks(n: Column) -> Column:
        return F.array(
            *(
                round_fn(get_position(p, n)).cast("long")
                for p in shares.values()
                for round_fn in (F.floor, F.ceil)
            )
        )

    def interpolate(probability: float) -> Column:
        position = get_position(probability, F.col("n"))
        low, high = (
            F.max(F.when(F.col("rank") == round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (position - F.floor(position)).cast("double")

    order_stats = order_statistics(
        df, groups, finite_or_null(value), get_ranks, rows_per_task
    )
    return order_stats.groupBy(*groups, "n").agg(
        *(interpolate(p).alias(name) for name, p in shares.items())
    )


def local_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, shares: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` for a few groups (e.g. features) as a local table, in half as many steps."""
    histograms = build_histograms(
        df, groups, finite_or_null(value), ranks_for_quantiles(shares.values())
    )
    ddl = ", ".join(
        [
            df.select(*groups).schema.toDDL(),
            "n bigint",
            *(f"{name} double" for name in shares),
        ]
    )
    rows = [
        (*group, hist.n, *map(hist.quantile, shares.values()))
        for group, hist in histograms.items()
    ]
    return create_local_table(df.sparkSession, ddl, rows)


def sketch_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, shares: Iterable[float]
) -> DataFrame:
    """Compute the count ``n`` and an array of quantile ``estimates`` of each group's finite values in one scan.

    Groups with no finite values are omitted. The KLL sketch (Karnin et al., FOCS 2016) is randomized, so
    estimates vary between runs; the rank error is well under ``n / 1000``. Sketches are merged in two stages,
    so that no task receives a sketch from every other task.
    """
    values = df.select(*groups, finite_or_null(value).alias("value")).dropna(
        subset="value"
    )
    buckets = values.withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    ).groupBy(*groups, "lane")
    sketches = buckets.agg(
        F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch")
    )
    merged_df = sketches.groupBy(*groups).agg(
        F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch")
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.expr(f"array({', '.join(f'{p}D' for p in shares)})")
    )
    return merged_df.select(
        *groups,
        F.kll_sketch_get_n_double("sketch").alias("n"),
        estimates.alias("estimates"),
    )


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, shares: Mapping[str, float]
) -> DataFrame:
    """Return :func:`sketch_quantiles` estimates with the same schema as :func:`exact_quantiles`."""
    estimates_df = sketch_quantiles(df, groups, value, shares.values())
    return estimates_df.select(
        *groups,
        "n",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(shares)),
    )


def _filter_ranges_by_rank(
    ranges: DataFrame, parent_cols: Sequence[str], ranks_fn: RanksFn
) -> DataFrame:
    """Compute the rank offset ``below`` for each range of a parent, and keep ranges containing a requested rank."""
    running_window = (
        Window.partitionBy(*parent_cols)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset, size = F.col("below"), F.col("size")
    ranks_in_range = F.filter(
        F.array_distinct(ranks_fn(F.col("n"))),
        lambda rank: (rank >= offset) & (rank < offset + size),
    )
    offsets_df = ranges.withColumn(
        "below", offset + F.sum("size").over(running_window) - size
    )
    return offsets_df.withColumn("ranks", ranks_in_range).filter(F.size("ranks") > 0)

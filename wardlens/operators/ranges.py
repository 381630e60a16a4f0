"""Compute exact order statistics without a global sort or collecting the data to the driver.

Values are counted in coarse ranges, and only the few ranges that contain a target rank are split, until each
contains a single distinct value. Two scans suffice when these ranges are small; each additional scan narrows
them by a factor of about 1,000.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.errors import UnusableData
from wardlens.functions.values import clip
from wardlens.functions.vectors import to_matrix, assemble_vector
from wardlens.operators.relational import null_safe_join

MAX_FETCHED_RANGES = 5_000_000
MAX_FETCHED_VALUES = 500_000

_SLICES = 1024
_BAND_BITS = 7
_BAND_LIMIT = 1e290
_BAND_FACTOR = float(2 ** (53 - _BAND_BITS) + 1)
_CHUNK_CELLS = 1 << 22
_SUBRANGE_SCHEMA = (
    "position bigint, parent bigint, piece double, "
    "size bigint, low double, high double, average double, variance double"
)

TargetRanksFn = Callable[[Mapping[tuple, int]], Mapping[tuple, Sequence[int]]]


@dataclass(frozen=True)
class RangeHistogram:
    """A histogram of one group's values, with ascending ``ranges`` and a count of ``missing`` values.

    Each range has a ``size``, ``low`` and ``high`` bounds, and the ``average`` and ``variance`` of its values.
    """

    ranges: np.ndarray
    missing: int

    @property
    def n(self) -> int:
        """The number of non-missing values."""
        return int(self.ranges["size"].sum())

    def holding(self, ranks: Sequence[int]) -> np.ndarray:
        """Return the range containing each zero-based rank."""
        return self.ranges[
            np.searchsorted(self.ranges["size"].cumsum(), ranks, side="right")
        ]

    def values_at(self, ranks: Sequence[int]) -> list:
        """Return the values at ``ranks``. The histogram must have been built for these ranks."""
        return self.holding(ranks)["low"].tolist()

    def quantile(self, probability: float) -> float:
        """Return the linearly interpolated quantile. The histogram must have been built for this probability."""
        low, high = self.values_at(_bounding_ranks(probability, self.n))
        return low + (high - low) * float(_quantile_position(probability, self.n) % 1)


def build_histograms(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    ranks_fn: TargetRanksFn,
    max_values: int = MAX_FETCHED_VALUES,
) -> dict[tuple, RangeHistogram]:
    """Build a :class:`RangeHistogram` per group in which every target rank falls in a single-value range.

    Group keys must have low cardinality, e.g. features or classes. ``value`` is a finite double, an integer or
    null, and ``ranks_fn`` maps the sizes of all groups to each group's target ranks. A scan collects at most
    ``max_values`` individual values, regardless of group size.
    """
    group_cols, values = list(group_cols), with_bands(df, group_cols, value)

    def collect_subranges(parents: pd.DataFrame) -> pd.DataFrame:
        table = pa.Table.from_pandas(
            parents[[*group_cols, "band", "low", "high", "crowded"]],
            preserve_index=False,
        )
        return _collect_ranges(
            split(
                values, df.sparkSession.createDataFrame(table), group_cols, *_moments()
            ).drop("parent"),
            group_cols,
        )

    return _refine_ranges(
        _collect_ranges(
            aggregate_ranges(values, [*group_cols, "band"], *_moments()), group_cols
        ),
        group_cols,
        collect_subranges,
        ranks_fn,
        max_values,
    )


def build_column_histograms(
    df: DataFrame,
    columns: Sequence[str],
    ranks_fn: TargetRanksFn,
    max_values: int = MAX_FETCHED_VALUES,
) -> dict[tuple, RangeHistogram]:
    """Like :func:`build_histograms`, but keyed by position in ``columns``. Non-finite values count as missing.

    Tasks pre-aggregate bounded chunks by column, so Spark merges one row per range instead of one per cell.
    """
    values = df.select(assemble_vector(columns).alias("values"))
    keys = ["position", "parent", "piece"]
    size = F.col("size")
    subrange_window = Window.partitionBy(*keys)
    mean = F.sum(size * F.col("average")).over(subrange_window) / F.sum(size).over(
        subrange_window
    )
    sum_of_squares = F.sum(
        size * (F.col("variance") + (F.col("average") - F.col("mean")) ** 2)
    )
    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    moments = F.first("mean").alias("average"), (sum_of_squares / F.sum(size)).alias(
        "variance"
    )

    def collect_subranges(parents: pd.DataFrame | None) -> pd.DataFrame:
        subranges = values.mapInArrow(
            partial(_aggregate_chunks, parents=parents), _SUBRANGE_SCHEMA
        ).withColumn("mean", mean)
        return _collect_ranges(
            subranges.groupBy(*keys).agg(F.sum(size).alias("size"), *bounds, *moments),
            ["position"],
        )

    return (
        _refine_ranges(
            collect_subranges(None),
            ["position"],
            collect_subranges,
            ranks_fn,
            max_values,
        )
        if columns
        else {}
    )


def build_histograms_from_splits(
    df: DataFrame, group_cols: Sequence[str], split_points: Sequence[Column]
) -> dict[tuple, RangeHistogram]:
    """Build histograms of the ``value`` column in one scan, with no range crossing any of the ``split_points``."""
    above_flags = [
        (F.col("value") > split_point).alias(f"above_{i}")
        for i, split_point in enumerate(split_points)
    ]
    return _histograms_by_group(
        _collect_ranges(
            aggregate_ranges(df, [*group_cols, *above_flags], *_moments()), group_cols
        ),
        list(group_cols),
    )


def ranks_for_quantiles(probabilities: Iterable[float]) -> TargetRanksFn:
    """Return a function that computes the ranks :meth:`RangeHistogram.quantile` needs for ``probabilities``."""
    probabilities = list(probabilities)
    return lambda sizes: {
        group: [rank for p in probabilities for rank in _bounding_ranks(p, n)]
        for group, n in sizes.items()
    }


def with_bands(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Select ``group_cols``, ``value`` and ``band``, which bins values of any scale by rounding to their leading bits."""
    clipped = clip(F.col("value").cast("double"), -_BAND_LIMIT, _BAND_LIMIT)
    # Veltkamp splitting removes the low-order bits.
    scaled = clipped * _BAND_FACTOR
    return df.select(*group_cols, value.alias("value")).withColumn(
        "band", scaled - (scaled - clipped)
    )


def aggregate_ranges(
    values: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate values into one range per key, with ``size``, ``low``, ``high`` and any ``extra_aggs``."""
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    return values.groupBy(*keys).agg(F.count("*").alias("size"), *bounds, *extra_aggs)


def split(
    values: DataFrame, ranges: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Split ``crowded`` ranges into equal-width bins and the rest by distinct value, then aggregate each subrange.

    A subrange inherits its range's other columns and stores that range's lower bound as ``parent``.
    """
    value = F.col("value")
    start = F.col("parent")
    end = F.col("end")
    parents = ranges.withColumnsRenamed({"low": "parent", "high": "end"})
    in_range_df = null_safe_join(values, parents, [*group_cols, "band"]).where(
        value.between(start, end)
    )
    subrange_key = F.when(
        F.col("crowded"), F.floor((value - start) / (end - start) * _SLICES)
    ).otherwise(value)
    inherited_cols = [
        name for name in parents.columns if name not in ("end", "crowded")
    ]
    return aggregate_ranges(
        in_range_df, [*inherited_cols, subrange_key.alias("piece")], *extra_aggs
    ).drop("piece")


def _refine_ranges(
    ranges: pd.DataFrame,
    group_cols: list[str],
    collect_subranges: Callable[[pd.DataFrame], pd.DataFrame],
    ranks_fn: TargetRanksFn,
    max_values: int,
) -> dict[tuple, RangeHistogram]:
    """Replace ranges with their subranges until every target rank falls in a single-value range."""
    while True:
        histograms = _histograms_by_group(ranges, group_cols)
        target_ranks = ranks_fn(
            {group: histogram.n for group, histogram in histograms.items()}
        )
        target_indices = {
            index
            for group, histogram in histograms.items()
            for index in histogram.holding(target_ranks[group])["index"]
        }
        unresolved = ranges[
            ranges.index.isin(target_indices) & (ranges["low"] < ranges["high"])
        ].sort_values("size")
        if unresolved.empty:
            return histograms
        subranges = collect_subranges(
            unresolved.assign(crowded=unresolved["size"].cumsum() > max_values)
        )
        ranges = pd.concat(
            [ranges.drop(unresolved.index), subranges], ignore_index=True
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield matrices of bounded size, transposed to one row per input column."""
    buffered, cell_count = [], 0
    for batch in batches:
        buffered.append(to_matrix(batch["values"]).T.copy())
        cell_count += buffered[-1].size
        if cell_count >= _CHUNK_CELLS:
            yield np.hstack(buffered)
            buffered, cell_count = [], 0
    if cell_count:
        yield np.hstack(buffered)


def _aggregate_chunks(
    batches: Iterable[pa.RecordBatch], parents: pd.DataFrame | None
) -> Iterator[pa.RecordBatch]:
    """Aggregate bands and missing values per chunk and column or, given ``parents``, subranges as in :func:`split`."""
    for chunk in _iter_chunks(batches):
        sorted_columns = [np.sort(values[np.isfinite(values)]) for values in chunk]
        aggregates = []
        if parents is None:
            for position, values in enumerate(sorted_columns):
                clipped = values.clip(-_BAND_LIMIT, _BAND_LIMIT)
                scaled = clipped * _BAND_FACTOR
                n_missing = chunk.shape[1] - len(values)
                aggregates.append(
                    _aggregate_runs(position, 0, values, scaled - (scaled - clipped))
                )
                aggregates.append(
                    _aggregate_runs(
                        position, -1, np.full(n_missing, np.nan), np.zeros(n_missing)
                    )
                )
        else:
            for parent in parents.itertuples():
                values = sorted_columns[parent.position]
                range_values = values[
                    values.searchsorted(parent.low) : values.searchsorted(
                        parent.high, side="right"
                    )
                ]
                bin_indices = np.floor(
                    (range_values - parent.low) / (parent.high - parent.low) * _SLICES
                )
                aggregates.append(
                    _aggregate_runs(
                        parent.position,
                        parent.Index,
                        range_values,
                        bin_indices if parent.crowded else range_values,
                    )
                )
        yield pa.record_batch(
            {
                name: np.concatenate([runs[name] for runs in aggregates])
                for name in aggregates[0]
            }
        )


def _aggregate_runs(
    position: int, parent: int, values: np.ndarray, subrange_keys: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate ascending ``values`` into one range per run of equal ``subrange_keys``."""
    starts = np.flatnonzero(np.diff(subrange_keys, prepend=np.nan))
    sizes = np.diff(starts, append=len(values))
    low = values[starts]
    average = low + np.add.reduceat(values - low.repeat(sizes), starts) / sizes
    return {
        "position": np.full(len(starts), position),
        "parent": np.full(len(starts), parent),
        "piece": subrange_keys[starts],
        "size": sizes,
        "low": low,
        "high": values[starts + sizes - 1],
        "average": average,
        "variance": np.add.reduceat((values - average.repeat(sizes)) ** 2, starts)
        / sizes,
    }


def _quantile_position(probability: float, n: int) -> Fraction:
    """Return the quantile's rank as a ``Fraction``, so that a product such as 0.07 * 100 is an exact integer."""
    return Fraction(str(probability)) * (n - 1)


def _bounding_ranks(probability: float, n: int) -> tuple[int, int]:
    return math.floor(_quantile_position(probability, n)), math.ceil(
        _quantile_position(probability, n)
    )


def _moments() -> tuple[Column, Column]:
    return F.avg("value").alias("average"), F.var_pop("value").alias("variance")


def _collect_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> pd.DataFrame:
    table = ranges.limit(MAX_FETCHED_RANGES + 1).toArrow()
    if table.num_rows > MAX_FETCHED_RANGES or any(
        table[name].null_count for name in group_cols
    ):
        raise UnusableData(
            f"Cannot group by {', '.join(group_cols)}: there are nulls or far too many values."
        )
    return table.to_pandas()


def _histograms_by_group(
    ranges: pd.DataFrame, group_cols: list[str]
) -> dict[tuple, RangeHistogram]:
    """Build a histogram for each group with non-missing values. A range's ``index`` is its row in ``ranges``."""
    histograms = {}
    for group, rows in ranges.sort_values("low").groupby(group_cols):
        records = np.asarray(rows.to_records())
        has_values = rows["low"].notna().to_numpy()
        if has_values.any():
            histograms[group] = RangeHistogram(
                records[has_values], int(records["size"][~has_values].sum())
            )
    return histograms

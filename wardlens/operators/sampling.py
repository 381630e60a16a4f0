"""Class counts, class weights, and stratified splits and folds of exact size.

``randomSplit`` and ``sampleBy`` give only approximate sizes, and their results depend on the file layout.
Here each row's key is hashed, and each class is split at the hash values of the target ranks. Once
those few split points are known, assignment is a projection and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.errors import UnusableData
from wardlens.functions.values import SEED, seeded_hash, recode
from wardlens.functions.vectors import name_at
from wardlens.operators.ranges import build_histograms

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
HELD_OUT_SHARE = Fraction(3, 10)
TEST_SHARE_OF_HELD_OUT = Fraction(1, 2)
FOLDS = 5
MAX_CLASSES = 100

ClassCounts = Mapping[Hashable, int]
SplitSizesFn = Callable[[ClassCounts], Mapping[Hashable, Sequence[int]]]


def class_counts(df: DataFrame, label: str) -> dict[Hashable, int]:
    """Count the rows per class. Raise ``UnusableData`` if the label has nulls or too many distinct values."""
    return _validate_class_counts(
        dict(df.groupBy(label).count().take(MAX_CLASSES + 1)), label
    )


def class_balance(
    df: DataFrame, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` and ``share`` of each class within each group."""
    counts = df.groupBy(*group_cols, label).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*group_cols))
    )


def balanced_weights(counts: ClassCounts) -> dict[Hashable, float]:
    """Return inverse-frequency class weights, scaled so that the row weights sum to the row count."""
    return {
        value: sum(counts.values()) / (len(counts) * count)
        for value, count in counts.items()
    }


def with_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column using :func:`balanced_weights`."""
    return df.withColumn(
        "weight",
        recode(label, balanced_weights(class_counts(df, label))).cast("double"),
    )


def allocate_proportionally(size: int, counts: ClassCounts) -> dict[Hashable, int]:
    """Allocate ``size`` across classes in proportion to their counts, using the largest remainder method."""
    total = max(sum(counts.values()), 1)
    quotas = {value: size * count // total for value, count in counts.items()}
    by_remainder = sorted(counts, key=lambda value: -(size * counts[value] % total))
    for value in by_remainder[: size - sum(quotas.values())]:
        quotas[value] += 1
    return quotas


def split_sizes(
    counts: ClassCounts,
    held_out: Fraction = HELD_OUT_SHARE,
    test: Fraction = TEST_SHARE_OF_HELD_OUT,
) -> dict[Hashable, list[int]]:
    """Return the train, validation and test sizes per class. The held-out and test totals are rounded up."""
    held_out_counts = allocate_proportionally(
        math.ceil(held_out * sum(counts.values())), counts
    )
    test_counts = allocate_proportionally(
        math.ceil(test * sum(held_out_counts.values())), held_out_counts
    )
    return {
        value: [
            counts[value] - held_out_counts[value],
            held_out_counts[value] - test_counts[value],
            test_counts[value],
        ]
        for value in counts
    }


def fold_sizes(counts: ClassCounts, folds: int = FOLDS) -> dict[Hashable, list[int]]:
    """Return the fold sizes per class. Remainders are assigned round-robin, continuing from the previous class."""
    sizes, offset = {}, 0
    for value, count in counts.items():
        sizes[value] = [
            count // folds + ((fold - offset) % folds < count % folds)
            for fold in range(folds)
        ]
        offset += count
    return sizes


def part_number(
    df: DataFrame, label: str, lottery: Column, sizes: SplitSizesFn
) -> Column:
    """Return each row's zero-based split index, with each class ordered by ``lottery``.

    ``sizes`` maps class counts to split sizes per class. The counts are a by-product of finding the split points.
    """

    def get_boundary_ranks(group_sizes: Mapping[tuple, int]) -> dict[tuple, list[int]]:
        counts = _validate_class_counts(
            {value: count for (value,), count in group_sizes.items()}, label
        )
        sizes_by_class = sizes(counts)
        return {
            (value,): [
                rank
                for rank in accumulate(sizes_by_class[value])
                if rank < counts[value]
            ]
            for value in counts
        }

    histograms = build_histograms(df, [label], lottery, get_boundary_ranks)
    split_index_by_class = {
        value: sum(
            (
                (lottery >= split_point).cast("int")
                for split_point in histograms[value,].values_at(ranks)
            ),
            F.lit(0),
        )
        for (value,), ranks in get_boundary_ranks(
            {group: histogram.n for group, histogram in histograms.items()}
        ).items()
    }
    return recode(label, split_index_by_class).cast("int")


def stratified_split(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    held_out: Fraction = HELD_OUT_SHARE,
    test: Fraction = TEST_SHARE_OF_HELD_OUT,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: by default 70% train, 15% validation and 15% test per class. Keys must be unique."""
    sizes_fn = partial(split_sizes, held_out=held_out, test=test)
    return df.withColumn(
        "split",
        name_at(
            part_number(df, label, seeded_hash(keys, "split", seed), sizes_fn), SPLITS
        ),
    )


def stratified_folds(
    df: DataFrame, label: str, keys: Sequence[str], folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, per class and overall. Keys must be unique."""
    return df.withColumn(
        "fold",
        part_number(
            df, label, seeded_hash(keys, "fold", seed), partial(fold_sizes, folds=folds)
        ),
    )


def _validate_class_counts(counts: ClassCounts, label: str) -> dict[Hashable, int]:
    if None in counts or len(counts) > MAX_CLASSES:
        raise UnusableData(
            f"{label} is no class label: it has nulls or over {MAX_CLASSES} values."
        )
    return dict(sorted(counts.items()))

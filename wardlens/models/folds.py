"""Training data partitioning and fold assignment for model fitting and cross-validation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import MAX_CONCURRENT_JOBS, run_concurrently, materialize
from wardlens.errors import UnusableData
from wardlens.operators.oversampling import synthetic_rows
from wardlens.operators.relational import union_by_name
from wardlens.operators.sampling import FOLDS, stratified_folds

# Launching a task and merging its result costs about as much as training on this many rows.
_TASK_COST_ROWS = 500
_MAX_TASK_CELLS = 16_000_000


def materialize_training_rows(
    df: DataFrame, label: str, keys: Sequence[str], concurrent_fits: int = 1
) -> DataFrame:
    """Materialize ``label``, ``features`` and ``keys``, deterministically partitioned and sorted by the keys.

    Learners sample by partition and row position, so this makes a fit reproducible regardless of input file
    layout or cluster configuration. Task overhead is paid on each of a learner's many scans, so the partition
    count grows only with the square root of the row count until partitions reach their size limit. Fewer
    partitions are used when concurrent fits share the cores.
    """
    row_count, first_row = run_concurrently(
        df.sparkSession, [df.count, df.select("features").first]
    )
    if not row_count:
        raise UnusableData("There are no training rows.")
    target_partitions = math.isqrt(row_count // (concurrent_fits * _TASK_COST_ROWS))
    num_partitions = max(
        math.ceil(row_count * len(first_row.features) / _MAX_TASK_CELLS),
        target_partitions,
        1,
    )
    train_df = df.select(F.col(label).cast("int").alias("label"), "features", *keys)
    return materialize(
        train_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


@dataclass(frozen=True)
class Folds:
    """All cross-validation folds in one DataFrame with ``label``, ``features``, ``fold`` and ``fit_only``.

    A regular row is held out of its own fold and used for training in all others. A ``fit_only`` row is
    synthetic: it is used for training only in its own fold and is never scored.
    """

    rows: DataFrame
    count: int = FOLDS

    @classmethod
    def of(cls, folds_df: DataFrame, label: str, count: int = FOLDS) -> Folds:
        """Materialize the output of :func:`assign_folds` or :func:`oversample_within_folds` for training."""
        keys = [name for name in folds_df.columns if name not in (label, "features")]
        return cls(
            materialize_training_rows(folds_df, label, keys, MAX_CONCURRENT_JOBS), count
        )

    @staticmethod
    def is_fitted(fold: int) -> Column:
        """Return a predicate that selects the fold's training rows."""
        return (F.col("fold") == fold) == F.col("fit_only")

    def require_both_classes(self) -> None:
        """Fail fast if any fold's training set is missing a class."""
        present_in_fold = [
            F.bool_or(self.is_fitted(fold)) for fold in range(self.count)
        ]
        classes = (
            self.rows.groupBy("label")
            .agg(F.array(*present_in_fold).alias("seen"))
            .take(3)
        )
        if {row.label for row in classes if all(row.seen)} != {0, 1}:
            raise UnusableData(
                "Cross-validation needs the classes 0 and 1 among the fitted rows of every fold."
            )

    def sizes(self) -> list[list[int]]:
        """Return the training and validation row counts for each fold."""
        validation_counts = (
            F.count_if((F.col("fold") == fold) & ~F.col("fit_only"))
            for fold in range(self.count)
        )
        fold_sizes = (
            F.array(F.count_if(self.is_fitted(fold)), validation_count)
            for fold, validation_count in enumerate(validation_counts)
        )
        return list(self.rows.agg(*fold_sizes).first())

    def fitted(self, fold: int) -> DataFrame:
        """Return the fold's training rows."""
        return self.rows.filter(self.is_fitted(fold))

    def held_out(self, fold: int | None = None) -> DataFrame:
        """Return the validation rows for ``fold``, or for all folds by default."""
        validation_df = self.rows.filter(~F.col("fit_only"))
        return (
            validation_df
            if fold is None
            else validation_df.filter(F.col("fold") == fold)
        )


def assign_folds(
    df: DataFrame, label: str, keys: Sequence[str], count: int = FOLDS
) -> DataFrame:
    """Assign rows to stratified folds without oversampling."""
    folds_df = stratified_folds(df.select(*keys, label, "features"), label, keys, count)
    return folds_df.withColumn("fit_only", F.lit(False))


def oversample_within_folds(
    real: DataFrame,
    label: str,
    key: str,
    count: int = FOLDS,
    recall: float | None = None,
) -> DataFrame:
    """Assign real rows to stratified folds and balance each with synthetic rows from its own training set only."""
    folds_df = materialize(
        assign_folds(real, label, [key], count).withColumn("copy_no", F.lit(0))
    )

    def oversample_fold(fold: int) -> DataFrame:
        synthetic_df = synthetic_rows(
            folds_df.filter(Folds.is_fitted(fold)), label, key, recall=recall
        )
        return synthetic_df.withColumns(
            {"fold": F.lit(fold), "fit_only": F.lit(True)}
        ).select(*folds_df.columns)

    return union_by_name(
        [
            folds_df,
            *run_concurrently(
                real.sparkSession,
                [partial(oversample_fold, fold) for fold in range(count)],
            ),
        ]
    )

"""Build preprocessed train, validation and test sets from a feature table, oversampling the training set."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize
from wardlens.errors import UnusableData
from wardlens.functions.values import finite_or_null
from wardlens.models.folds import (
    Folds,
    assign_folds,
    oversample_within_folds,
    materialize_training_rows,
)
from wardlens.operators.oversampling import mark_original_rows, synthetic_rows
from wardlens.operators.preparation import Preprocessor, require_features
from wardlens.operators.profile import missingness
from wardlens.operators.relational import union_by_name
from wardlens.operators.sampling import SPLITS, TRAIN, class_balance, stratified_split
from wardlens.plans.description import get_model_features
from wardlens.plans.study import AS_PUBLISHED, LABEL, STAY, Study
from wardlens.sources.files import Location
from wardlens.sources.schemas import require_columns
from wardlens.sources.stages import Run, Stage, write_stage
from wardlens.sources.tables import read_feature_file

log = logging.getLogger(__name__)

SETS = "sets"
PREPARATION = "preparation"
_FOLDS = "folds"


@dataclass(frozen=True)
class TrainingSets:
    """Preprocessed ``rows`` of all three splits, including synthetic training rows, and the fitted preprocessor.

    ``balanced_folds`` is set only if the study oversamples within folds. It is computed once and shared
    by all models because the nearest-neighbour searches dominate the cost.
    """

    rows: DataFrame
    preparation: Preprocessor
    balanced_folds: DataFrame | None = None

    @classmethod
    def read(cls, run: Run) -> TrainingSets:
        """Load the sets written by :func:`training_sets_job`."""
        folds_df = run.read_table(_FOLDS) if _FOLDS in run.schemas else None
        return cls(
            run.read_table(SETS),
            Preprocessor.from_table(run.read_table(PREPARATION)),
            folds_df,
        )

    def split(self, name: str) -> DataFrame:
        """Return the named split. For stored sets, partition pruning skips the other splits' files."""
        if name not in SPLITS:
            raise ValueError(f"{name!r} is none of {SPLITS}.")
        return self.rows.filter(F.col("split") == name)

    def real(self) -> DataFrame:
        """Return the original (non-synthetic) rows, one per stay."""
        return self.rows.filter(F.col("copy_no") == 0).select(
            STAY, LABEL, "split", "features"
        )

    def train_rows(self) -> DataFrame:
        """Materialize the training set for model fitting."""
        return materialize_training_rows(self.split(TRAIN), LABEL, [STAY, "copy_no"])

    def folds(self) -> Folds:
        """Return the cross-validation folds of the training set."""
        if self.balanced_folds is None:
            return Folds.of(
                assign_folds(self.split(TRAIN), LABEL, [STAY, "copy_no"]), LABEL
            )
        return Folds.of(self.balanced_folds, LABEL)


def split_and_fit_preprocessor(
    features_df: DataFrame, on_train: bool
) -> tuple[DataFrame, Preprocessor]:
    """Add a ``split`` column and fit the preprocessor on the training rows if ``on_train``, else on all rows."""
    feature_cols = get_model_features(features_df)
    require_columns(features_df.columns, [STAY], "The feature table")
    assign_splits = partial(
        stratified_split,
        features_df.withColumn(LABEL, F.col(LABEL).cast("int")),
        LABEL,
        [STAY],
    )
    if not on_train:
        return tuple(
            run_concurrently(
                features_df.sparkSession,
                [assign_splits, partial(Preprocessor.fit, features_df, feature_cols)],
            )
        )
    splits_df = assign_splits()
    return splits_df, Preprocessor.fit(
        splits_df.filter(F.col("split") == TRAIN), feature_cols
    )


def build_preprocessed_splits(features_df: DataFrame, on_train: bool) -> TrainingSets:
    """Build the preprocessed train, validation and test sets without oversampling."""
    splits_df, preprocessor = split_and_fit_preprocessor(features_df, on_train)
    require_features(preprocessor.features)
    return TrainingSets(
        mark_original_rows(
            materialize(preprocessor.vectors(splits_df, [STAY, "split", LABEL]))
        ),
        preprocessor,
    )


def build_training_sets(
    features_df: DataFrame, study: Study = AS_PUBLISHED
) -> TrainingSets:
    """Split, preprocess and oversample the data. The validation and test sets are never resampled."""
    sets = build_preprocessed_splits(features_df, study.prepare_on_train)
    _check_complete(sets.rows)
    train_df = sets.split(TRAIN)
    oversamplers = (
        [synthetic_rows, oversample_within_folds]
        if study.oversample_in_folds
        else [synthetic_rows]
    )
    synthetic_df, *folds = run_concurrently(
        features_df.sparkSession,
        [
            partial(oversampler, train_df, LABEL, STAY, recall=study.neighbour_recall)
            for oversampler in oversamplers
        ],
    )
    combined_df = union_by_name(
        [sets.rows, synthetic_df.withColumn("split", F.lit(TRAIN))]
    )
    combined_df = combined_df.select(
        STAY, "copy_no", "split", LABEL, "neighbour_id", "gap", "features"
    )
    return TrainingSets(combined_df, sets.preparation, *folds)


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, out_dir: str
) -> DataFrame:
    """Write the fitted preprocessor for later scoring and return the table read back from storage."""
    return write_stage(preprocessor.to_table(spark), out_dir, PREPARATION)


def save_splits(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows partitioned by ``split`` and return the table read back from storage."""
    return write_stage(df, out_dir, "splits", partition_by=["split"])


def training_sets_job(
    spark: SparkSession,
    feature_file: str,
    out_dir: str,
    study: Study = AS_PUBLISHED,
    resume: bool = False,
) -> Run:
    """Write the ``sets`` and ``preparation`` tables, plus missingness and class balance reports."""
    features_df = read_feature_file(spark, feature_file)
    feature_cols = get_model_features(features_df)

    def write_sets(run: Run) -> None:
        sets = build_training_sets(features_df, study)
        run.facts["dropped_features"] = sorted(
            set(feature_cols) - set(sets.preparation.features)
        )
        log.info("Dropped for having no values: %s", run.facts["dropped_features"])
        write_tasks = [
            partial(run.write_table, SETS, sets.rows, partition_by=["split"]),
            partial(run.write_table, PREPARATION, sets.preparation.to_table(spark)),
        ]
        if sets.balanced_folds is not None:
            write_tasks.append(partial(run.write_table, _FOLDS, sets.balanced_folds))
        stored_df, *_ = run_concurrently(spark, write_tasks)
        run.write_report(
            "train_balance", _train_class_balance(stored_df), ["resampled", LABEL]
        )

    def build(run: Run) -> None:
        write_missingness_report = partial(
            run.write_report,
            "missingness",
            missingness(features_df, feature_cols),
            ["place"],
        )
        run_concurrently(spark, [partial(write_sets, run), write_missingness_report])

    input_fingerprint = {
        "features": str(feature_file),
        "stamp": Location(spark, feature_file).stamp(),
    }
    settings = study.settings(
        "prepare_on_train", "oversample_in_folds", "neighbour_recall"
    )
    return Stage(spark, out_dir, SETS).produce(
        build, input_fingerprint | settings, resume
    )


def _check_complete(preprocessed_df: DataFrame) -> None:
    has_missing_value = F.exists(
        "features", lambda value: finite_or_null(value).isNull()
    )
    n_incomplete, n_train = preprocessed_df.agg(
        F.count_if(has_missing_value), F.count_if(F.col("split") == TRAIN)
    ).first()
    if n_incomplete:
        raise UnusableData(f"{n_incomplete} rows still lack a value after imputation.")
    if not n_train:
        raise UnusableData("The train set is empty.")


def _train_class_balance(df: DataFrame) -> DataFrame:
    """Return the training set's class distribution before and after resampling."""
    resampled_flags = F.when(F.col("copy_no") == 0, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    train_df = df.filter(F.col("split") == TRAIN).select(
        LABEL, F.explode(resampled_flags).alias("resampled")
    )
    return class_balance(train_df, LABEL, ["resampled"])

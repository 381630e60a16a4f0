"""Shared code for the two text classifiers: bounded sampling, the SVM solver, column scoring and persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.cluster import create_local_table
from wardlens.errors import MissingInput
from wardlens.functions.values import SEED, as_column, seeded_hash, sigmoid
from wardlens.llm.batches import iter_text_slices
from wardlens.llm.columns import sanitize_utf8
from wardlens.operators.relational import union_by_name
from wardlens.sources.files import Location

# A sparse training row: its nonzero columns (as indices or a slice) and their values.
Row = tuple[np.ndarray | slice, np.ndarray]

_LOG_ODDS_PER_MARGIN = 4.0
_FAIR_SHARE = 0.1
_MAX_EPOCHS = 200
_TOLERANCE = 0.05


class TextClassifier(ABC):
    """A fitted model that assigns a margin to each full text: positive for label 1, negative for label 0.

    Attributes:
        saved_columns: The schema of the single row used to persist the model.
    """

    saved_columns: ClassVar[str]

    @abstractmethod
    def margins(self, texts: pa.StringArray) -> np.ndarray:
        """Return the margin of each text."""

    def score(self, text: Column | str) -> Column:
        """Map the margin to a score from 0 to 1, with 0.5 at the decision boundary. Null text is scored as empty."""

        @F.arrow_udf("double")
        def margin(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *(self.margins(part) for _, part in iter_text_slices(texts)),
                    ]
                )
            )

        return sigmoid(_LOG_ODDS_PER_MARGIN * margin(sanitize_utf8(text)))

    @abstractmethod
    def keep_clean(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose ``text`` scores on the clean side of ``threshold``, preserving all columns."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new path as Parquet, so it can be reused to score unlabelled corpora."""
        create_local_table(spark, self.saved_columns, [self._to_row()]).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model of this class. Its scores are identical to those of the original model."""
        if Location(spark, path).exists():
            model_df = spark.read.parquet(path)
            if model_df.columns == StructType.fromDDL(cls.saved_columns).names:
                (row,) = model_df.toArrow().to_pylist()
                return cls._from_row(row)
        raise MissingInput(f"There is no saved {cls.__name__} at {path}.")

    @abstractmethod
    def _to_row(self) -> tuple:
        """Serialize the model to a row matching :attr:`saved_columns`."""

    @classmethod
    @abstractmethod
    def _from_row(cls, row: dict[str, Any]) -> Self:
        """Deserialize a model from a saved row."""


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_chars: int,
) -> tuple[pa.StringArray, np.ndarray]:
    """Return a sample of full texts in a reproducible random order, and a mask of those with label 1.

    ``labels`` maps each ``doc_id`` to a 0/1 label in ``label_col``. Other rows are ignored, and duplicates count
    once per occurrence. Sampling stops for a class at ``max_rows`` texts or once it reaches ``max_chars``
    characters. Texts longer than a tenth of that budget are considered last, so a few very long ones cannot
    dominate their class. The ids are sampled first, so the documents are scanned but not shuffled.
    """
    sort_key = seeded_hash(["doc_id"], "training sample")
    labels_df = labels.select(
        "doc_id", as_column(label_col).try_cast("double").alias("label")
    ).dropna()
    ids_df = union_by_name(
        labels_df.filter(F.col("label") == y).orderBy(sort_key).limit(max_rows)
        for y in (0, 1)
    )
    texts_df = documents.select("doc_id", sanitize_utf8("text").alias("text")).join(
        F.broadcast(ids_df), "doc_id"
    )
    length = F.length("text")
    window = Window.partitionBy("label").orderBy(
        length > _FAIR_SHARE * max_chars, sort_key, "text"
    )
    preceding_chars = (
        F.sum(length).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - length
    )
    within_budget = (preceding_chars < max_chars) & (
        F.row_number().over(window) <= max_rows
    )
    sample_df = texts_df.select(
        "text", "label", sort_key.alias("lot"), within_budget.alias("fits")
    ).filter("fits")
    table = sample_df.toArrow().sort_by(
        [(name, "ascending") for name in ("lot", "label", "text")]
    )
    return (
        table["text"].combine_chunks().cast(pa.string()),
        table["label"].to_numpy() == 1,
    )


def fit_linear_svm(
    rows: Sequence[Row], labels: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights and bias.

    The objective is half the squared norm of the weights and bias plus ``cost`` times the total hinge loss. Rows
    whose dual variable stays at a bound leave the active set for a few epochs (shrinking) and are then rechecked.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(SEED)
    active_set = range(len(rows))
    for epoch in range(1, _MAX_EPOCHS + 1):
        epoch_indices = rng.permutation(active_set).tolist()
        active_set = []
        max_gradient = 0.0
        for i in epoch_indices:
            columns, values = rows[i]
            gradient = signs[i] * (float(weights[columns] @ values) + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_dual - duals[i]) * signs[i]:
                weights[columns] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
                active_set.append(i)
        if max_gradient < _TOLERANCE and len(epoch_indices) == len(rows):
            break
        if max_gradient < _TOLERANCE or epoch % 10 == 0:
            active_set = range(len(rows))
    return weights, bias

"""Helpers for feature vectors as ``array<double>`` columns and as NumPy matrices in Arrow UDFs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.values import nested_literal, quoted


def assemble_vector(columns: Sequence[str]) -> Column:
    """Combine the named numeric columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    ).cast("array<double>")


def name_at(index: Column | str, names: Sequence[str]) -> Column:
    """Return the name of the vector element at the zero-based ``index``."""
    return F.get(nested_literal(list(names), "array<string>"), index)


def dot(vector: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of a vector column and fixed weights."""
    products = F.zip_with(
        vector,
        nested_literal(list(weights), "array<double>"),
        lambda x, weight: x * weight,
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to Arrow lists."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, pa.array(matrix.ravel())
    )

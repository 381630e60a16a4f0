"""Null-aware numeric expressions and deterministic pseudo-random values."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal, such as per-feature parameters, as a single plan node regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity, so one comparison rejects NaN and both infinities.
    return F.abs(as_column(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return F.when(is_finite(number), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to ``[low, high]``. Null values stay null and null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def recode(value: Column | str, mapping: Mapping) -> Column:
    """Replace values using a small mapping. Unmapped values become null."""
    value = as_column(value)
    result = F.when(F.lit(False), None)
    for key, replacement in mapping.items():
        result = result.when(value == key, replacement)
    return result


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def predict_label(
    probability: Column | str, inclusive: bool, threshold: float = 0.5
) -> Column:
    """Return 1 if the probability exceeds the threshold (or equals it, if ``inclusive``), otherwise 0."""
    probability = as_column(probability)
    return (probability >= threshold if inclusive else probability > threshold).cast(
        "int"
    )


def seeded_hash(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key columns, salt and seed into a deterministic pseudo-random 64-bit integer.

    Unlike ``rand``, the result is stable across task retries and file layout changes. Different salts give
    independent hashes, and distinct values of a single integer key never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return :func:`seeded_hash` scaled to ``[0, 1)``."""
    return F.shiftrightunsigned(seeded_hash(keys, salt, seed), 11) / float(1 << 53)

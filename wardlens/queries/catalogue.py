"""Look up the built-in queries by name for the CLI."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wardlens.queries import (
    cohort,
    description,
    evaluation,
    events,
    features,
    ingest,
    preparation,
    saved_models,
    training,
)

_MODULES = (
    ingest,
    cohort,
    events,
    features,
    description,
    preparation,
    training,
    saved_models,
    evaluation,
)
_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if get_type_hints(function) == _SIGNATURE
    }

"""Data quality checks. Each returns a single row with the checked and failed row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.relational import union_by_name


def check_condition(df: DataFrame, failure_condition: Column) -> DataFrame:
    """Count rows that match ``failure_condition`` as failures."""
    return df.agg(
        F.count("*").alias("n_checked"), F.count_if(failure_condition).alias("n_failed")
    )


def check_foreign_key(
    df: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows with a null key or no match in ``parents`` as failures. Only per-key counts are shuffled."""
    parent_keys = parents.select(*keys).distinct().withColumn("known", F.lit(True))
    key_counts = df.groupBy(*keys).count().join(parent_keys, list(keys), "left")
    return _aggregate_check_counts(
        key_counts, F.when(F.col("known").isNull(), F.col("count"))
    )


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicates (all but one row per key) as failures."""
    return _aggregate_check_counts(df.groupBy(*keys).count(), F.col("count") - 1)


def build_check_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the check results into one report, labelled by ``check_name``."""
    return union_by_name(
        check.select(F.lit(name).alias("check_name"), "*")
        for name, check in checks.items()
    )


def _aggregate_check_counts(key_counts: DataFrame, num_failed: Column) -> DataFrame:
    return key_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_checked"),
        F.coalesce(F.sum(num_failed), F.lit(0)).alias("n_failed"),
    )

"""Distributed prefix sums for windows too large for a single task, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MIN_RANGE_ROWS, _MAX_RANGE_ROWS = 16, 100_000
_RANGES_PER_PARTITION = 8


def rows_per_range(spark: SparkSession, num_rows: int) -> int:
    """Return a target row count per range that keeps ranges small and shuffle partitions balanced."""
    num_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(num_rows // num_ranges, _MIN_RANGE_ROWS), _MAX_RANGE_ROWS)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    key_range: Column,
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each group. Group keys must not be null.

    Rows are ordered by the integer ``key_range`` and then by ``order_cols``, which must have no ties. Each range
    is sorted independently and offset by the totals of the preceding ranges.
    """
    ranged_df = df.withColumn("_range", key_range)
    range_keys = [*group_cols, "_range"]

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals_df = ranged_df.groupBy(*range_keys).agg(F.sum(amount).alias("_total"))
    offsets_df = totals_df.select(
        *range_keys,
        exclusive_sum(F.col("_total"), group_cols, "_range").alias("_offset"),
    )
    result_df = ranged_df.join(offsets_df, range_keys).withColumn(
        output_col, F.col("_offset") + exclusive_sum(amount, range_keys, *order_cols)
    )
    return result_df.drop("_range", "_offset")

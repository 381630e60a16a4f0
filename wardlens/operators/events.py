"""Time-window joins anchored on episodes, and aggregations of the events in each window."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.times import time_sort_key, window_end
from wardlens.functions.values import finite_or_null, quoted
from wardlens.operators.relational import JoinFn, join_plainly

BASIC_STATISTICS = ("mean", "min", "max", "std", "count")
TREND_STATISTICS = ("first", "last", "delta")

# Time bucket size in window lengths, chosen so that few windows span two buckets and need to be duplicated.
_WINDOWS_PER_PERIOD = 4


def join_events_in_window(
    events: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    time_col: str,
    anchor_col: str,
    hours: float,
    join: JoinFn = join_plainly,
) -> DataFrame:
    """Join each event to every anchor row with the same keys from 0 to ``hours`` hours before it, inclusive.

    The join key includes a time bucket, so a key with many anchors and many events only pairs rows that are
    close in time. This also prevents a downstream per-key aggregate from reusing the join's partitioning,
    which lets adaptive query execution split a hot key's partition. If many windows of a key can overlap,
    pass ``join_many_to_many`` as ``join``.
    """
    bucket_seconds = max(1, math.ceil(hours * 3600 * _WINDOWS_PER_PERIOD))

    def to_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_timestamp(timestamp) / bucket_seconds)

    start, end = F.col(anchor_col), F.col("_closes")
    windows = anchors.withColumn("_closes", window_end(anchor_col, hours))
    windows = windows.withColumn(
        "_period",
        F.explode(F.array_distinct(F.array(to_bucket(start), to_bucket(end)))),
    )
    joined = join(
        events.withColumn("_period", to_bucket(F.col(time_col))),
        windows,
        [*keys, "_period"],
    )
    return joined.filter(F.col(time_col).between(start, end)).drop("_period", "_closes")


def summarize_events(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sort_key: Column | None = None,
) -> DataFrame:
    """Compute :data:`BASIC_STATISTICS` over each key's finite values; ``std`` is the sample standard deviation.

    With a ``sort_key``, also compute :data:`TREND_STATISTICS`: the first and last finite values and their
    difference. A key whose values are all missing gets a count of 0 and nulls for the other statistics.
    """
    readings = events.withColumn("_reading", finite_or_null(value_col))
    reading = F.col("_reading")
    agg_exprs = {
        "mean": F.avg(reading),
        "min": F.min(reading),
        "max": F.max(reading),
        "std": F.stddev_samp(reading),
        "count": F.count(reading),
    }
    if sort_key is not None:
        readings = readings.withColumn("_order", F.when(reading.isNotNull(), sort_key))
        first = F.min_by(reading, "_order")
        last = F.max_by(reading, "_order")
        agg_exprs |= {"first": first, "last": last, "delta": last - first}
    return readings.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a small number of partial :data:`BASIC_STATISTICS` rows per key into overall statistics."""
    count = F.col("count")
    mean = F.col("mean")
    total = F.sum("count")
    key_window = Window.partitionBy(*keys)
    with_mean = summaries.withColumn(
        "_mean",
        F.try_divide(F.sum(count * mean).over(key_window), total.over(key_window)),
    )
    sum_squares = (count - 1) * F.coalesce(F.col("std") ** 2, F.lit(0.0)) + count * (
        mean - F.col("_mean")
    ) ** 2
    min_value, max_value = F.min("min"), F.max("max")
    std = F.when(min_value < max_value, F.sqrt(F.sum(sum_squares) / (total - 1))).when(
        total > 1, 0.0
    )
    agg_exprs = zip(
        BASIC_STATISTICS,
        (F.max("_mean"), min_value, max_value, std, total),
        strict=True,
    )
    return with_mean.groupBy(*keys).agg(*(expr.alias(name) for name, expr in agg_exprs))


def compute_event_trends(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    position_col: str,
    value_col: str,
) -> DataFrame:
    """Compute ``n_values``, the start and end times and values, and the value ``delta`` for each key.

    Events are ordered by ``time_col``, then by the integer ``position_col``. ``start_order`` and ``end_order``
    hold the sort keys of the first and last events, which :func:`merge_trends` needs.
    """
    fields = {
        "order": time_sort_key(time_col, position_col),
        "time": F.col(time_col),
        "value": F.col(value_col),
    }
    endpoint_cols = (
        expr.alias(f"{prefix}_{name}")
        for name, expr in fields.items()
        for prefix in ("start", "end")
    )
    return merge_trends(
        events.select(*keys, F.lit(1).alias("n_values"), *endpoint_cols), keys
    )


def merge_trends(trends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial results from :func:`compute_event_trends` into one overall trend per key."""
    start = F.min_by("start_value", "start_order")
    end = F.max_by("end_value", "end_order")
    return trends.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        start.alias("start_value"),
        end.alias("end_value"),
        (end - start).alias("delta"),
        F.min("start_order").alias("start_order"),
        F.max("end_order").alias("end_order"),
    )


def get_first_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    position_col: str,
    value_col: str,
) -> DataFrame:
    """Return the position, time and value of each key's earliest event, breaking ties by lowest position."""
    grouped = events.withColumn(
        "_order", time_sort_key(time_col, position_col)
    ).groupBy(*keys)
    return grouped.agg(
        F.min_by(position_col, "_order").alias(position_col),
        F.min(time_col).alias(time_col),
        F.min_by(value_col, "_order").alias(value_col),
    )


def deduplicate_events(
    events: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Keep each key's first event by ``position_col``, adding ``n_copies`` and a flag for conflicting finite values."""
    reading = F.col("_reading")
    grouped = events.withColumn("_reading", finite_or_null(value_col)).groupBy(*keys)
    return grouped.agg(
        F.min(position_col).alias(position_col),
        F.min_by(reading, position_col).alias(value_col),
        F.count("*").alias("n_copies"),
        (~F.min(reading).eqNullSafe(F.max(reading))).alias("conflicting"),
    )


def build_pivot_columns(
    concepts: Sequence[str], statistics: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Build the standard column mapping for :func:`pivot_summary`: one ``<concept>_<statistic>`` per pair."""
    return {
        f"{concept}_{statistic}": (concept, statistic)
        for concept in concepts
        for statistic in statistics
    }


def pivot_summary(
    summary: DataFrame,
    key: str,
    concept_col: str,
    output_cols: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Pivot from one row per key and concept to one row per key.

    ``output_cols`` maps each output name to its concept and statistic, so the schema is known before any job
    runs. If a key has no row for a concept, its statistics are null, including the count. Unlike ``pivot``,
    this shuffles the rows while they are still narrow; each key collects at most one row per requested concept.
    """
    concepts = sorted({name for name, _ in output_cols.values()})
    entry = F.struct(
        concept_col,
        F.struct(*sorted({statistic for _, statistic in output_cols.values()})),
    )
    grouped = (
        summary.filter(F.col(concept_col).isin(concepts)).repartition(key).groupBy(key)
    )
    concept_maps = grouped.agg(
        F.map_from_entries(F.collect_list(entry)).alias("_found")
    )
    aliases = {name: f"_concept_{index}" for index, name in enumerate(concepts)}
    concept_structs = concept_maps.select(
        key, *(F.col("_found")[name].alias(alias) for name, alias in aliases.items())
    )
    exprs = (
        f"{aliases[concept]}.{quoted(statistic)} as {quoted(name)}"
        for name, (concept, statistic) in output_cols.items()
    )
    return concept_structs.selectExpr(key, *exprs)

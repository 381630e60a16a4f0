"""Index episode selection, outcome labelling, and lookback joins over an entity's history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.times import time_sort_key
from wardlens.operators.relational import JoinFn, join_hot_keys, union_by_name


def first_episode(
    episodes: DataFrame,
    entity_col: str,
    start_col: str,
    tiebreak_col: str,
    fill_nulls: bool = False,
) -> DataFrame:
    """Return each entity's first episode by ``start_col`` (nulls last), then the unique integer ``tiebreak_col``.

    With ``fill_nulls``, each column independently takes its first non-null value, so nulls in the first
    episode are filled from later ones. This uses an aggregate rather than a window so that entities with
    very many episodes are partially aggregated before the shuffle.
    """
    sort_key = F.col("_order")
    agg_exprs = [
        F.min_by(
            name, F.when(F.col(name).isNotNull(), sort_key) if fill_nulls else sort_key
        ).alias(name)
        for name in episodes.columns
        if name != entity_col
    ]
    return (
        episodes.withColumn("_order", time_sort_key(start_col, tiebreak_col))
        .groupBy(entity_col)
        .agg(*agg_exprs)
        .select(*episodes.columns)
    )


def attach_outcome(
    episodes: DataFrame,
    outcomes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    repeats: bool = False,
) -> DataFrame:
    """Add the outcome's ``time_col`` and a ``label_col`` that is 1 if that time is non-null and 0 otherwise.

    Each episode gets its earliest outcome or, with ``repeats``, appears once per matching outcome row.
    """
    keys, outcome_times = list(keys), outcomes.select(*keys, time_col)
    if repeats:
        # Spark cannot split a hot key on the right of an outer join, so handle matched and unmatched rows separately.
        unmatched = episodes.join(
            outcome_times.select(keys).distinct(), keys, "left_anti"
        )
        joined = join_hot_keys(episodes, outcome_times, keys).unionByName(
            unmatched, allowMissingColumns=True
        )
    else:
        joined = episodes.join(
            outcome_times.dropna(subset=time_col)
            .groupBy(keys)
            .agg(F.min(time_col).alias(time_col)),
            keys,
            "left",
        )
    return joined.withColumn(label_col, F.col(time_col).isNotNull().cast("int"))


def attrition(steps: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count at each successive selection step and the number of rows the next step excludes."""
    counts = union_by_name(
        df.agg(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.count("*").alias("n"),
        )
        for step_no, (step, df) in enumerate(steps.items(), start=1)
    )
    next_count = F.lead("n").over(Window.orderBy("step_no"))
    return counts.withColumn("excluded", F.coalesce(F.col("n") - next_count, F.lit(0)))


def join_prior_episodes(
    index_df: DataFrame,
    episodes: DataFrame,
    entity_col: str,
    index_time_col: str,
    start_col: str,
    join: JoinFn = join_hot_keys,
) -> DataFrame:
    """Join each index row to the same entity's episodes that started strictly before ``index_time_col``.

    If an entity can have many index rows, pass ``join_many_to_many`` as ``join``.
    """
    return join(index_df, episodes, [entity_col]).filter(
        F.col(start_col) < F.col(index_time_col)
    )


def category_counts(
    df: DataFrame, key: str, category: Column, output_cols: Mapping[str, str]
) -> DataFrame:
    """Count rows per key and category; ``output_cols`` maps each category to its output column name."""
    counts = [
        F.count_if(F.col("category") == value).alias(name)
        for value, name in output_cols.items()
    ]
    return df.select(key, category.alias("category")).groupBy(key).agg(*counts)

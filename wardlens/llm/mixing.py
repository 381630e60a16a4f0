"""Mix data sources to target weights using weighted fair queueing (Demers et al., SIGCOMM 1989).

Each source queues its documents in shuffled order. A document's virtual finish time is the cumulative word
count of its source divided by the source's target. Sorting all documents by finish time interleaves the sources
so that every segment of the output has the target proportions. The output is truncated at the total budget.

Only DataFrame functions are used. Both sorts are split into many small ranges to avoid skew from large sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.cluster import store
from wardlens.functions.values import SEED, finite_or_null, uniform
from wardlens.llm.columns import wrap_row_in_struct, word_count
from wardlens.llm.prefix_sums import rows_per_range, with_prefix_sum
from wardlens.operators.relational import null_safe_join

_DOCUMENT_KEY_COLUMNS = ["source", "doc_id"]


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return documents.select("source").distinct().withColumn("weight", weight)


@dataclass(frozen=True)
class Mix:
    """A weighted mix of ``budget`` times the corpus word count, with at most ``max_passes`` passes per source.

    The budget is allocated by ``weights``, a DataFrame of ``source`` and ``weight``. Any share that a source
    cannot fill is redistributed to the others. Documents are never split, so each source ends up less than one
    of its documents away from its target. The result depends on ids and ``seed``, not on input partitioning.

    A null source is treated like any other. Sources without a positive weight are excluded, as are texts that
    are null or have no words. Rows with the same source and id, including a null id, are selected or dropped
    together. Empty input produces empty output.
    """

    budget: float = 1.0
    max_passes: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "A mix needs a budget of at least 0 and at least one pass."
            )

    def plan(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` per row.

        Sizes and positions are in words. ``positions`` holds the start offset of each copy of the document.
        """
        sizes_df, targets_df, schedule_df = self._schedule(documents, weights)
        positions_df = schedule_df.groupBy(
            F.struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
        ).agg(F.collect_list("position").alias("at"))
        keyed_df = null_safe_join(sizes_df, targets_df, ["source"]).withColumn(
            "document", F.struct(*_DOCUMENT_KEY_COLUMNS)
        )
        positions = F.sort_array(F.coalesce("at", F.array()))
        sampled_words = (F.col("size") * F.size(positions)).alias("taken")
        plan_df = keyed_df.join(positions_df, "document", "left")
        return plan_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words,
            positions.alias("positions"),
        )

    def apply(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, in mix order and repeated once per selection."""
        *_, schedule_df = self._schedule(documents, weights)
        wrapped_df = wrap_row_in_struct(
            documents, **{name: F.col(name) for name in _DOCUMENT_KEY_COLUMNS}
        )
        return (
            null_safe_join(
                wrapped_df,
                store(schedule_df).hint("shuffle_hash"),
                _DOCUMENT_KEY_COLUMNS,
            )
            .orderBy("position")
            .select("row.*")
        )

    def _schedule(
        self, documents: DataFrame, weights: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Compute row sizes, per-source targets and the ``position`` of every document copy in the mix."""
        sizes_df = store(
            documents.select(*_DOCUMENT_KEY_COLUMNS, word_count("text").alias("size"))
        )
        num_rows, total_words = sizes_df.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()
        word_budget = self.budget * total_words
        size = F.col("size")
        num_ranges = num_rows // rows_per_range(documents.sparkSession, num_rows) + 1
        targets_df = store(self._targets(sizes_df, weights, word_budget))

        doc_sizes_df = (
            sizes_df.filter(size > 0)
            .groupBy(_DOCUMENT_KEY_COLUMNS)
            .agg(F.sum(size).alias("size"))
        )
        passes = F.sequence(
            F.lit(0), F.ceil(F.col("target") / F.col("source_size")) - 1
        )
        queued_df = null_safe_join(
            doc_sizes_df, targets_df.filter("target > 0"), ["source"]
        ).withColumn("pass", F.explode(passes))
        random_key = uniform([*_DOCUMENT_KEY_COLUMNS, "pass"], "mix", self.seed)
        key_range = F.col("pass") * num_ranges + F.floor(random_key * num_ranges)
        queued_df = with_prefix_sum(
            queued_df, "waiting", size, ["queue"], key_range, [random_key, "doc_id"]
        )

        finish_time = (F.col("waiting") + size) / F.col("target")
        finish_times_df = store(
            queued_df.filter("waiting < target").select(
                *_DOCUMENT_KEY_COLUMNS, "size", "queue", finish_time.alias("finish")
            )
        )
        time_range = F.floor(F.least("finish", F.lit(1.0)) * num_ranges)
        schedule_df = with_prefix_sum(
            finish_times_df,
            "position",
            size,
            [],
            time_range,
            ["finish", "queue", "doc_id"],
        )
        return (
            sizes_df,
            targets_df,
            schedule_df.filter(F.col("position") + size <= word_budget).select(
                *_DOCUMENT_KEY_COLUMNS, "position"
            ),
        )

    def _targets(
        self, sizes_df: DataFrame, weights: DataFrame, word_budget: float
    ) -> DataFrame:
        """Allocate the budget by water-filling, returning one row per source with its ``queue`` id and target.

        A source's target is its weight times the water level, capped at its capacity. Sources saturate in order
        of capacity per unit weight. Assuming that all preceding sources are saturated never overestimates the
        level and is exact at the first unsaturated source, so the level is the maximum estimate.
        """
        clipped_weights_df = weights.select(
            "source", F.greatest(finite_or_null("weight"), F.lit(0.0)).alias("weight")
        )
        by_source = (
            sizes_df.select("source", "size")
            .unionByName(clipped_weights_df, allowMissingColumns=True)
            .groupBy("source")
        )
        sources_df = by_source.agg(
            F.sum("size").alias("source_size"),
            F.coalesce(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
        weight = F.col("weight")
        capacity = F.when(weight > 0, F.col("source_size") * self.max_passes).otherwise(
            0
        )
        saturation_window = Window.orderBy(F.try_divide(capacity, weight), "source")
        ranked_df = sources_df.dropna(subset="source_size").withColumn(
            "queue", F.row_number().over(saturation_window)
        )
        remaining_budget = word_budget - (
            F.sum(capacity).over(saturation_window) - capacity
        )
        estimate = F.try_divide(
            remaining_budget, F.sum(weight).over(Window.orderBy(F.desc("queue")))
        )
        water_level = F.max("estimate").over(Window.partitionBy())
        target = F.least(capacity.cast("double"), water_level * weight).alias("target")
        return ranked_df.withColumn("estimate", estimate).select(
            "source", "queue", "source_size", target
        )

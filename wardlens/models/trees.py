"""Scoring and Shapley values for tree ensembles stored as a table with one row per tree.

The table has ``model``, ``tree_id`` and ``nodes`` (root first). A row goes to the right child if its value
is finite and above the threshold. A ``forest`` averages leaf probabilities, and a ``boosted`` model sums
leaf log-odds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from wardlens.cluster import spread
from wardlens.functions.values import (
    predict_label,
    seeded_hash,
    finite_or_null,
    recode,
    sigmoid,
)
from wardlens.functions.vectors import from_matrix, name_at, to_matrix, assemble_vector
from wardlens.models.tree_blocks import TreeBlock

FOREST, BOOSTED = "forest", "boosted"

# A node takes about 60 bytes.
MAX_BLOCK_NODES = 2_000_000
_ROW_BLOCK_CELLS = 10_000_000
_CONTRIBUTION_FIELDS = [
    StructField("model", StringType()),
    StructField("amounts", ArrayType(DoubleType())),
]

Kernel = Callable[[TreeBlock, np.ndarray], np.ndarray]


class TreeEnsembles:
    """Scores and explains whichever of the forest and boosted models are present in a tree table."""

    def __init__(
        self,
        trees: DataFrame,
        features: Sequence[str],
        max_block_nodes: int = MAX_BLOCK_NODES,
    ):
        self.trees = trees.filter(F.col("model").isin(FOREST, BOOSTED)).select(
            "model", "tree_id", "nodes"
        )
        self.features = list(features)
        weighted_leaf_sum = F.aggregate(
            "nodes",
            F.lit(0.0),
            lambda acc, node: acc
            + F.coalesce(node["cover"] * node["leaf_value"], F.lit(0.0)),
        )
        model_stats = self.trees.groupBy("model").agg(
            F.count("*").alias("trees"),
            F.sum(F.size("nodes")).alias("nodes"),
            F.sum(weighted_leaf_sum / F.col("nodes")[0]["cover"]).alias("expected"),
        )
        summary = model_stats.collect()
        self.tree_blocks = math.ceil(
            sum(row.nodes for row in summary) / max_block_nodes
        )
        self.divisors = {
            row.model: row.trees if row.model == FOREST else 1 for row in summary
        }
        self.base_values = {
            row.model: row.expected / self.divisors[row.model] for row in summary
        }

    def score(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``model_output``, ``probability`` and ``predicted`` (probability >= 0.5) per ``model`` and row.

        ``key_cols`` are passed through to the output and must uniquely identify a row.
        """
        partials = self._over_trees(self._rows(df, key_cols), TreeBlock.leaf_sums)
        output = F.col("model_output")
        return (
            self._added_up(
                partials.select(
                    "model", *key_cols, F.col("amounts")[0].alias("model_output")
                ),
                "model_output",
            )
            .withColumn(
                "probability",
                F.when(F.col("model") == BOOSTED, sigmoid(output)).otherwise(output),
            )
            .withColumn("predicted", predict_label("probability", inclusive=True))
        )

    def shapley_values(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the ``value`` and exact path-dependent Shapley value ``phi`` per ``model``, row and feature.

        A row's Shapley values and ``base_value`` sum to its ``model_output``.
        """
        rows = spread(self._rows(df, key_cols)).withColumn("_values", F.col("_vector"))
        exploded = self._over_trees(rows, TreeBlock.shapley_sums).select(
            "*", F.posexplode("amounts").alias("at", "phi")
        )
        feature = name_at("at", self.features)
        value = finite_or_null(F.get("_values", "at"))
        partials = exploded.select(
            "model", *key_cols, feature.alias("feature"), value.alias("value"), "phi"
        )
        return self._added_up(partials, "phi").withColumn(
            "base_value", recode("model", self.base_values).cast("double")
        )

    def _rows(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.select(*key_cols, assemble_vector(self.features).alias("_vector"))

    def _added_up(self, partials: DataFrame, value_col: str) -> DataFrame:
        """Sum each row's partial results across tree blocks."""
        if self.tree_blocks <= 1:
            return partials
        return partials.groupBy(partials.drop(value_col).columns).agg(
            F.sum(value_col).alias(value_col)
        )

    def _over_trees(self, rows: DataFrame, kernel: Kernel) -> DataFrame:
        """Apply ``kernel`` and return its partial results as ``amounts`` per row, ``model`` and tree block."""
        schema = StructType(rows.drop("_vector").schema.fields + _CONTRIBUTION_FIELDS)
        features, divisors = self.features, self.divisors

        def apply_kernel(
            batches: Iterator[pa.RecordBatch], trees: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            trees = trees.sort_by("tree_id")
            blocks = {
                model: TreeBlock(
                    trees.filter(pc.equal(trees["model"], model))["nodes"], features
                )
                for model in trees["model"].unique().to_pylist()
            }
            for batch in batches:
                passthrough = batch.drop_columns("_vector")
                matrix = to_matrix(batch["_vector"])
                for model, block in blocks.items():
                    with_model = passthrough.append_column(
                        "model", pa.repeat(model, len(batch))
                    )
                    yield with_model.append_column(
                        "amounts", from_matrix(kernel(block, matrix) / divisors[model])
                    )

        if self.tree_blocks > 1:
            return self._by_tiles(rows, apply_kernel, schema)
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(self.trees.toArrow())
        return rows.mapInArrow(
            lambda batches: apply_kernel(batches, broadcast_trees.value), schema
        )

    def _by_tiles(
        self, rows: DataFrame, apply_kernel: Callable, schema: StructType
    ) -> DataFrame:
        """Apply the kernel to each cogrouped (row block, tree block) pair, for ensembles too large to broadcast."""
        passthrough_cols = rows.drop("_vector").columns
        num_tree_blocks = self.tree_blocks
        num_row_blocks = max(
            1, math.ceil(rows.count() * len(self.features) / _ROW_BLOCK_CELLS)
        )

        def hash_to_block(keys: Sequence[str], num_blocks: int) -> Column:
            return F.pmod(seeded_hash(keys, "tile"), F.lit(num_blocks)).cast("int")

        def explode_blocks(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def process_tile(row_block: pa.Table, tree_block: pa.Table) -> pa.Table:
            batches = list(
                apply_kernel(
                    row_block.drop_columns(["_rows", "_trees"]).to_batches(), tree_block
                )
            )
            return pa.Table.from_batches(batches) if batches else pa.table({})

        rows = rows.withColumn(
            "_rows", hash_to_block(passthrough_cols, num_row_blocks)
        ).withColumn("_trees", explode_blocks(num_tree_blocks))
        trees = self.trees.withColumn(
            "_rows", explode_blocks(num_row_blocks)
        ).withColumn("_trees", hash_to_block(["tree_id"], num_tree_blocks))
        return (
            rows.groupBy("_rows", "_trees")
            .cogroup(trees.groupBy("_rows", "_trees"))
            .applyInArrow(process_tile, schema)
        )


def read_mllib_trees(
    spark: SparkSession, path: str, model: str, features: Sequence[str]
) -> DataFrame:
    """Read a saved MLlib forest or boosted classifier into a tree table; ``cover`` is the training weight."""
    node = F.col("nodeData")
    impurity_stats = node["impurityStats"]
    if model == FOREST:
        cover = impurity_stats[0] + impurity_stats[1]
        leaf_value = impurity_stats[1] / cover
    else:
        # MLlib's boosted margin is half the log-odds.
        cover = impurity_stats[0]
        leaf_value = 2 * F.col("weight") * node["prediction"]
    is_split = node["leftChild"] >= 0
    node_struct = F.struct(
        F.when(is_split, name_at(node["split"]["featureIndex"], features)).alias(
            "feature"
        ),
        F.when(is_split, node["split"]["leftCategoriesOrThreshold"][0]).alias(
            "threshold"
        ),
        F.when(is_split, node["leftChild"]).alias("left_child"),
        F.when(is_split, node["rightChild"]).alias("right_child"),
        cover.alias("cover"),
        F.when(~is_split, leaf_value).alias("leaf_value"),
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct(node["id"], node_struct.alias("node")))
    )["node"]
    weights = spark.read.parquet(f"{path}/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    nodes = spark.read.parquet(f"{path}/data").join(weights, "treeID")
    trees = nodes.groupBy(F.col("treeID").cast("long").alias("tree_id"))
    return trees.agg(F.lit(model).alias("model"), sorted_nodes.alias("nodes"))

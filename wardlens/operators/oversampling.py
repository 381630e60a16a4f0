"""SMOTE (Chawla et al., JAIR 2002): balance two classes by interpolating between neighbouring minority rows."""

from __future__ import annotations

import logging
from collections.abc import Hashable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize
from wardlens.functions.values import SEED, seeded_hash, uniform
from wardlens.operators.neighbours import nearest_neighbours
from wardlens.operators.relational import join_hot_keys
from wardlens.operators.sampling import ClassCounts, class_counts, part_number

log = logging.getLogger(__name__)

NEIGHBOURS = 5


def get_minority_class(counts: ClassCounts) -> Hashable | None:
    """Return the class with the fewest rows (the higher label on ties), or None with fewer than two classes."""
    return (
        min(sorted(counts, reverse=True), key=counts.get) if len(counts) > 1 else None
    )


def mark_original_rows(df: DataFrame) -> DataFrame:
    """Add the provenance columns that distinguish original rows from :func:`synthetic_rows`."""
    return df.withColumns(
        {
            "copy_no": F.lit(0),
            "neighbour_id": F.lit(None).cast("long"),
            "gap": F.lit(None).cast("double"),
        }
    )


def synthetic_rows(
    df: DataFrame,
    label: str,
    key: str,
    k: int = NEIGHBOURS,
    seed: int = SEED,
    recall: float | None = None,
) -> DataFrame:
    """Generate the minority rows needed to balance ``df``; empty if the minority class has at most ``k`` rows.

    Each row references its base row (``key``, with ``copy_no`` starting at 1) and one of the base row's ``k``
    nearest minority neighbours (``neighbour_id``); its ``features`` are interpolated between the two at fraction
    ``gap``. Sample counts per base row differ by at most one. ``df`` is scanned twice. The result is materialized,
    so reusing it does not repeat the neighbour search. Setting ``recall`` enables approximate search.
    """
    columns = [key, "copy_no", label, "neighbour_id", "gap", "features"]
    counts = class_counts(df, label)
    minority_class = get_minority_class(counts)
    if (
        minority_class is None
        or counts[minority_class] <= k
        or counts[minority_class] == max(counts.values())
    ):
        log.info("Adding no synthetic rows to classes of sizes %s", counts)
        return mark_original_rows(df).select(*columns).limit(0)

    minority_df = materialize(
        df.filter(F.col(label) == minority_class).select(key, label, "features")
    )
    copies_per_row, remainder = divmod(
        max(counts.values()) - counts[minority_class], counts[minority_class]
    )
    split_sizes = {minority_class: [counts[minority_class] - remainder, remainder]}
    extra_copy, neighbours = run_concurrently(
        df.sparkSession,
        [
            partial(
                part_number,
                minority_df,
                label,
                seeded_hash([key], "base", seed),
                lambda _: split_sizes,
            ),
            partial(nearest_neighbours, minority_df, key, "features", k, recall),
        ],
    )
    copies = F.posexplode(
        F.array_repeat(F.lit(None), extra_copy + copies_per_row)
    ).alias("copy_index", "nothing")
    key_cols = [key, "copy_no"]
    base_df = (
        minority_df.select("*", copies)
        .withColumn("copy_no", F.col("copy_index") + 1)
        .withColumn(
            "place",
            (F.pmod(seeded_hash(key_cols, "neighbour", seed), F.lit(k)) + 1).cast(
                "int"
            ),
        )
        .withColumn("gap", uniform(key_cols, "gap", seed))
    )
    target_df = minority_df.select(
        F.col(key).alias("neighbour_id"), F.col("features").alias("target")
    )
    interpolated = F.zip_with(
        "features", "target", lambda base, target: base + F.col("gap") * (target - base)
    )
    # The join key can be skewed: all duplicates of a vector share the same few neighbours.
    pairs_df = join_hot_keys(
        base_df.join(neighbours, [key, "place"]), target_df, ["neighbour_id"]
    )
    return materialize(pairs_df.withColumn("features", interpolated).select(*columns))


def smote(
    df: DataFrame,
    label: str,
    key: str,
    k: int = NEIGHBOURS,
    seed: int = SEED,
    recall: float | None = None,
) -> DataFrame:
    """Return the union of the original rows (``copy_no`` 0) and their :func:`synthetic_rows`."""
    synthetic_df = synthetic_rows(df, label, key, k, seed, recall)
    return (
        mark_original_rows(df).select(*synthetic_df.columns).unionByName(synthetic_df)
    )

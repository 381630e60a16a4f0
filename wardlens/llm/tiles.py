"""Split the buckets of a similarity join into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.values import seeded_hash
from wardlens.operators.relational import join_hot_keys


def assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Assign each bucket member a ``slice`` and replicate it to every tile ``(low, high)`` that uses that slice.

    Each member is a ``node`` with a ``home`` flag; members with ``home`` false are guests. Every pair with at
    least one home member falls in the ``low`` and ``high`` slices of exactly one tile, and buckets with no such
    pair are dropped. Slices hold about ``rows_per_slice`` members, so a hot bucket is spread across many tasks.
    """
    home_count = F.count_if("home")
    total = F.count("*")
    bucket_sizes_df = members.groupBy(*bucket_cols).agg(
        ((home_count > 0) & (total > 1)).alias("has_pairs"),
        F.ceil(home_count / rows_per_slice).alias("home_slices"),
        F.when(total > rows_per_slice, F.ceil((total - home_count) / rows_per_slice))
        .otherwise(0)
        .alias("guest_slices"),
    )
    home_slices = F.col("home_slices")
    guest_slices = F.col("guest_slices")
    salt = seeded_hash(["node"], "slice")
    in_home_slice = F.col("home") | (guest_slices == 0)
    slice_id = F.when(in_home_slice, F.pmod(salt, home_slices)).otherwise(
        home_slices + F.pmod(salt, guest_slices)
    )
    partner_slices = F.sequence(
        F.lit(0), home_slices + F.when(in_home_slice, guest_slices).otherwise(0) - 1
    )
    return (
        join_hot_keys(members, bucket_sizes_df.filter("has_pairs"), bucket_cols)
        .select(
            *members.columns,
            slice_id.alias("slice"),
            F.explode(partner_slices).alias("partner"),
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .drop("partner")
    )

"""Join and reshape helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import create_local_table, get_parallelism
from wardlens.functions.values import seeded_hash, finite_or_null, quoted
from wardlens.functions.vectors import name_at, assemble_vector

PAIRS_PER_TASK = 2_000_000

JoinFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def restrict_to(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``members`` (left semi join)."""
    return df.join(members.select(key), key, "left_semi")


def left_join_all(base_df: DataFrame, dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Left join each of ``dfs`` onto ``base_df``. Each must have at most one row per key."""
    return reduce(lambda acc, df: acc.join(df, key, "left"), dfs, base_df)


def join_plainly(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a standard inner join, for use with operators that accept a :data:`JoinFn`."""
    return left.join(right, list(keys))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_conditions).drop(
        *right_aliases.values()
    )


def join_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join in a way that lets adaptive query execution (AQE) split skewed keys.

    Skew join optimization needs two fresh shuffles whose partitioning no later step relies on, so aggregating by
    the same key before or after the join would disable it. Adding the keys' hash as a join key prevents that.
    """
    left, right = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    task_pairs: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner join with salted keys, targeting about ``task_pairs`` output rows per key and salt.

    AQE detects skew from input bytes, so it misses a key with little input but a huge join output.
    The larger side of such a key is distributed across salts, and the smaller side is replicated for each salt.
    """
    keys, spark = list(keys), left.sparkSession
    # An explicit partition count keeps Spark from coalescing partitions that look small.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )
    left_counts, right_counts = (
        side.groupBy(keys).agg(F.count("*").alias(name))
        for side, name in ((left, "_l"), (right, "_r"))
    )
    salts_per_key = F.ceil(F.col("_l") / task_pairs * F.col("_r")).alias("_parts")
    hot_keys = (
        left_counts.join(right_counts, keys)
        .select(*keys, salts_per_key, F.expr("_l >= _r as _deals_left"))
        .filter("_parts > 1")
    )

    def add_salt(side: DataFrame, is_left: bool) -> DataFrame:
        n_salts = F.coalesce("_parts", F.lit(1))
        hashed_salt = F.array(F.pmod(seeded_hash(side.columns, "salt"), n_salts))
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        salts = F.when(F.col("_deals_left") == is_left, hashed_salt).otherwise(
            all_salts
        )
        salted_df = side.join(hot_keys, keys, "left").select(
            *side.columns, F.explode(salts).alias("_salt")
        )
        return salted_df.repartition(n_partitions, *keys, "_salt")

    return (
        add_salt(left, True)
        .join(add_salt(right, False), [*keys, "_salt"])
        .drop("_salt")
    )


def content_fingerprint(df: DataFrame) -> str:
    """Return a string with the row count and a checksum of all values, independent of row order."""
    row_count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{row_count} rows with checksum {checksum}"


def to_long(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with ``keep_cols``, ``position``, ``feature`` and ``value`` (null if not finite).

    In long format, statistics need one small query plan and a fixed number of passes, regardless of table width.
    """
    long_df = df.select(
        *keep_cols, F.posexplode(assemble_vector(features)).alias("position", "value")
    )
    return long_df.withColumns(
        {"feature": name_at("position", features), "value": finite_or_null("value")}
    )


def create_feature_names_df(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Create one row per feature name, so that reports list every feature even for an empty table."""
    return create_local_table(spark, "feature string", zip(features))


def array_to_columns(
    df: DataFrame, array_col: str, names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and expand ``array_col`` into one named column per element."""
    return df.selectExpr(
        *keep_cols,
        *(
            f"{array_col}[{position}] as {quoted(name)}"
            for position, name in enumerate(names)
        ),
    )

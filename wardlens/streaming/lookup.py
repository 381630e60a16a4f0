"""The static side of a stream-static join, partitioned so each micro-batch scans only the buckets for its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import new_scratch_path
from wardlens.functions.values import seeded_hash

ROWS_PER_BUCKET = 20_000


class BucketedLookup:
    """A copy of ``table``, hash-partitioned by ``key`` into buckets of about ``bucket_rows`` rows."""

    def __init__(self, table: DataFrame, key: str, bucket_rows: int = ROWS_PER_BUCKET):
        spark = table.sparkSession
        self._buckets = table.count() // bucket_rows + 1
        self._bucket = F.pmod(
            seeded_hash([F.col(key).cast("long")], "lookup"), F.lit(self._buckets)
        )
        bucketed_df = table.withColumn("_bucket", self._bucket)
        path = new_scratch_path(spark, "lookup")
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            path
        )
        self._rows = spark.read.schema(bucketed_df.schema).parquet(path)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the batch's keys hash to. Other partitions are pruned."""
        if self._buckets == 1:
            return self._rows.drop("_bucket")
        bucket_ids = batch_df.agg(F.collect_set(self._bucket)).first()[0]
        return self._rows.filter(F.col("_bucket").isin(bucket_ids)).drop("_bucket")

"""Source data integrity checks and ingestion of the stay corrections feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.cluster import new_scratch_path
from wardlens.plans.ingest import (
    integrity_report,
    split_feed_batches,
    merge_feed_job,
    parse_feed_job,
)
from wardlens.sources.schemas import ICUSTAYS, STAY_FEED
from wardlens.sources.stay_feed import FIELDS
from wardlens.sources.tables import SourceTables, read_table

FEED_BATCHES = 3


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys, duplicate labels and invalid stay timestamps in the source tables."""
    return integrity_report(SourceTables.read(spark, data_dir))


def stay_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each feed line, with typed stay columns for valid lines."""
    parsed = parse_feed_job(
        read_table(spark, data_dir, STAY_FEED), new_scratch_path(spark, "feed")
    )
    return parsed.select("line_no", "status", *FIELDS, "los_hours")


def stay_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the stored ICU stays in batches and return the merged table."""
    batches = split_feed_batches(read_table(spark, data_dir, STAY_FEED), FEED_BATCHES)
    return merge_feed_job(
        read_table(spark, data_dir, ICUSTAYS), batches, new_scratch_path(spark, "stays")
    )

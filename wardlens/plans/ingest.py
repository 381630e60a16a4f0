"""Source data ingestion: load CSV exports, run integrity checks, and merge the feed of stay corrections."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import run_concurrently, materialize, spread
from wardlens.operators.integrity import (
    build_check_report,
    check_unique_key,
    check_condition,
    check_foreign_key,
)
from wardlens.operators.profile import column_profile
from wardlens.operators.relational import content_fingerprint, union_by_name
from wardlens.plans.study import ADMISSION, PATIENT, STAY, STAY_KEYS
from wardlens.sources.keyed_table import KeyedTable, merge_by_latest_version
from wardlens.sources.stages import Run, Stage
from wardlens.sources.stay_feed import (
    FIELDS,
    get_accepted_stays,
    parse_feed,
    get_rejected_lines,
)
from wardlens.sources.tables import SourceTables

SOURCES = "sources"
PROFILE = "profile"
FEED = "feed"
QUARANTINE = "quarantine"


def load_sources_job(spark: SparkSession, csv_dir: str, out_dir: str) -> Run:
    """Load the CSV exports in ``hosp``, ``icu`` and ``label`` into typed tables and write a column ``profile``.

    ``<out_dir>/sources`` can then be the source directory for other jobs. Event tables are sorted by item within
    partitions, which needs no shuffle and lets scans for the study's items skip pages holding only other items.
    """
    sources = vars(SourceTables.read(spark, csv_dir, single_use=True))

    def write_source_table(run: Run, name: str, df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions("itemid") if "itemid" in df.columns else df
        return run.write_table(name, sorted_df, compression="zstd")

    def build(run: Run) -> None:
        loaded_tables = run_concurrently(
            spark,
            [
                partial(write_source_table, run, name, df)
                for name, df in sources.items()
            ],
        )
        profiles = (
            column_profile(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in zip(sources, loaded_tables)
        )
        run.write_table(PROFILE, union_by_name(profiles))

    return Stage(spark, out_dir, SOURCES).produce(build, {"csv": str(csv_dir)})


def integrity_report(sources: SourceTables) -> DataFrame:
    """Report on ten checks for unmatched foreign keys, duplicate labels and invalid stay timestamps."""
    stays = sources.icustays
    labels = sources.label_death
    admissions = sources.admissions
    intime = F.col("intime")
    outtime = F.col("outtime")
    return build_check_report(
        {
            "stay_without_patient": check_foreign_key(
                stays, sources.patients, [PATIENT]
            ),
            "stay_without_admission": check_foreign_key(
                stays, admissions, [PATIENT, ADMISSION]
            ),
            "stay_without_label": check_foreign_key(stays, labels, STAY_KEYS),
            "stay_missing_time": check_condition(
                stays, intime.isNull() | outtime.isNull()
            ),
            "stay_negative_length": check_condition(stays, outtime < intime),
            "label_without_stay": check_foreign_key(labels, stays, STAY_KEYS),
            "label_repeated": check_unique_key(labels, STAY_KEYS),
            "chart_without_stay": check_foreign_key(
                sources.chartevents, stays, STAY_KEYS
            ),
            "lab_without_admission": check_foreign_key(
                sources.labevents, admissions, [ADMISSION]
            ),
            "diagnosis_without_admission": check_foreign_key(
                sources.diagnoses_icd, admissions, [ADMISSION]
            ),
        }
    )


def parse_feed_job(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write valid feed lines to the ``stays`` table and invalid ones to ``quarantine``; return all parsed lines."""
    parsed = materialize(parse_feed(spread(feed)))

    def build(run: Run) -> None:
        outputs = {
            "stays": get_accepted_stays(parsed),
            QUARANTINE: get_rejected_lines(parsed),
        }
        run_concurrently(
            feed.sparkSession,
            [partial(run.write_table, *output) for output in outputs.items()],
        )

    Stage(feed.sparkSession, out_dir, FEED).produce(build)
    return parsed


class StayStore:
    """Table of ICU stays upserted from the feed, with a quarantine table for invalid lines."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.stays = KeyedTable(
            spark,
            f"{out_dir}/stays",
            merge_by_latest_version([STAY], "last_line_no", ["was_loaded"]),
        )
        self.quarantine = KeyedTable(
            spark,
            f"{out_dir}/{QUARANTINE}",
            merge_by_latest_version(["line_no"], "line_no"),
        )

    def load(self, stays: DataFrame) -> None:
        """Load the initial snapshot of stays. Does nothing if already loaded."""
        if self.stays.last_batch() is None:
            initial_stays = stays.selectExpr(
                *FIELDS, "bigint(null) as last_line_no", "true as was_loaded"
            )
            self.stays.upsert(initial_stays, "initial")

    def merge(self, lines: DataFrame, batch_id: str | int) -> DataFrame:
        """Merge raw feed lines and return the valid ones. Each stay keeps its highest ``line_no`` across batches."""
        parsed = materialize(parse_feed(lines))
        # Upsert the stays last, because their commit marks the batch as merged.
        self.quarantine.upsert(get_rejected_lines(parsed), batch_id)
        latest_lines = (
            get_accepted_stays(parsed)
            .groupBy(STAY)
            .agg(F.max(F.struct("line_no", *FIELDS)).alias("line"))
        )
        updates = latest_lines.select("line.*").selectExpr(
            *FIELDS, "line_no as last_line_no", "false as was_loaded"
        )
        self.stays.upsert(updates, batch_id)
        return get_accepted_stays(parsed)

    def read(self) -> DataFrame:
        """Return the current stays with their ``origin`` (kept, updated or inserted) and ``last_line_no``."""
        is_unchanged = F.col("last_line_no").isNull()
        origin = (
            F.when(is_unchanged, "kept")
            .when(F.col("was_loaded"), "updated")
            .otherwise("inserted")
        )
        return self.stays.read().select(*FIELDS, origin.alias("origin"), "last_line_no")


def split_feed_batches(feed: DataFrame, max_batches: int) -> dict[str, DataFrame]:
    """Split the feed into at most ``max_batches`` batches of consecutive lines, keyed by line range."""
    min_line_no, max_line_no = feed.agg(F.min("line_no"), F.max("line_no")).first()
    if min_line_no is None:
        return {}
    batch_size = math.ceil((max_line_no - min_line_no + 1) / max_batches)
    ranges = (
        (start, min(start + batch_size - 1, max_line_no))
        for start in range(min_line_no, max_line_no + 1, batch_size)
    )
    return {
        f"lines {low} to {high}": feed.filter(F.col("line_no").between(low, high))
        for low, high in ranges
    }


def merge_feed_job(
    stays: DataFrame, batches: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Merge the named batches and return the stored stays.

    A batch is skipped only if its name and content fingerprint match a merged batch, so late lines are never lost.
    """
    store = StayStore(stays.sparkSession, out_dir)
    store.load(stays)
    merged_batch_ids = store.stays.batches()
    for name, lines in batches.items():
        if (
            batch_id := f"{name}: {content_fingerprint(lines)}"
        ) not in merged_batch_ids:
            store.merge(lines, batch_id)
    return store.read()

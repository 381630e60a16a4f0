"""Queries on the raw event tables: time windows, unit conversion, deduplication, percentiles and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.times import hours_between, minutes_between
from wardlens.functions.values import finite_or_null, is_finite
from wardlens.operators.concepts import map_concepts
from wardlens.operators.events import (
    deduplicate_events,
    join_events_in_window,
    get_first_events,
    summarize_events,
)
from wardlens.operators.profile import approx_coverage, coverage
from wardlens.operators.quantiles import approx_quantiles, exact_quantiles
from wardlens.operators.relational import join_many_to_many, union_by_name
from wardlens.plans.study import ADMISSION, BODY_SIZE_ITEMS, CORRECTED, PATIENT, STAY
from wardlens.queries.inputs import load_cohort_stays
from wardlens.sources.schemas import CHARTEVENTS, ICUSTAYS, LABEVENTS, USER_EVENTS
from wardlens.sources.tables import read_table

PERCENTS = (1, 25, 50, 75, 99)

_ITEM_KEYS = ("source", "itemid")
_PERCENTILES = {f"p{percent:02d}": percent / 100 for percent in PERCENTS}


def lab_events_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ICU stay to its admission's lab results from the first six hours of the stay (many-to-many)."""
    stays_df = read_table(spark, data_dir, ICUSTAYS).select(ADMISSION, STAY, "intime")
    labs_df = read_table(spark, data_dir, LABEVENTS).select(
        ADMISSION, "row_seq", "itemid", "charttime", "valuenum"
    )
    in_window_df = join_events_in_window(
        labs_df,
        stays_df,
        [ADMISSION],
        "charttime",
        "intime",
        hours=6,
        join=join_many_to_many,
    )
    hours_in = hours_between("intime", "charttime").alias("hours_in")
    return in_window_df.select(
        STAY,
        "row_seq",
        "itemid",
        "charttime",
        finite_or_null("valuenum").alias("valuenum"),
        hours_in,
    )


def canonical_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map chart events with finite, plausible values to named concepts in the corrected canonical units."""
    readings_df = map_concepts(
        read_table(spark, data_dir, CHARTEVENTS),
        CORRECTED.vital_items + BODY_SIZE_ITEMS,
    )
    valid_df = readings_df.filter(is_finite("valuenum"))
    return valid_df.select(
        "row_seq", STAY, "charttime", "concept", F.col("value").alias("canonical_value")
    )


def first_reading_after_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first finite reading per stay and item within 24 hours of ICU admission (a forward as-of join)."""
    valid_df = read_table(spark, data_dir, CHARTEVENTS).filter(is_finite("valuenum"))
    stays_df = read_table(spark, data_dir, ICUSTAYS).select(STAY, "intime")
    in_window_df = join_events_in_window(
        valid_df, stays_df, [STAY], "charttime", "intime", hours=24
    )
    first_readings_df = get_first_events(
        in_window_df, [STAY, "intime", "itemid"], "charttime", "row_seq", "valuenum"
    )
    wait_minutes = minutes_between("intime", "charttime").alias("wait_minutes")
    return first_readings_df.select(
        STAY, "itemid", "row_seq", "charttime", "valuenum", wait_minutes
    )


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chart events by stay, item and time, flagging duplicates with conflicting values."""
    chart_df = read_table(spark, data_dir, CHARTEVENTS)
    return deduplicate_events(
        chart_df, [STAY, "itemid", "charttime"], "row_seq", "valuenum"
    )


def measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles per item, as a basis for clipping bounds and plausibility limits."""
    probabilities = {"min_value": 0, **_PERCENTILES, "max_value": 1}
    return exact_quantiles(
        _load_all_events(spark, data_dir), _ITEM_KEYS, "valuenum", probabilities
    ).withColumnRenamed("n", "n_values")


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles in a single scan, returning one row per item and percentile."""
    estimates_df = approx_quantiles(
        _load_all_events(spark, data_dir), _ITEM_KEYS, "valuenum", _PERCENTILES
    )
    stack_args = ", ".join(
        f"{percent}, {col_name}" for percent, col_name in zip(PERCENTS, _PERCENTILES)
    )
    long_df = estimates_df.selectExpr(
        *_ITEM_KEYS, "n", f"stack({len(PERCENTS)}, {stack_args}) as (percent, estimate)"
    )
    return long_df.select(*_ITEM_KEYS, "percent", "n", "estimate")


def item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients, distinct admissions and missing values per item, for cohort patients only."""
    distinct_count_cols = {"n_subjects": PATIENT, "n_admissions": ADMISSION}
    patients_df = load_cohort_stays(spark, data_dir).select(PATIENT)
    return coverage(
        _load_all_events(spark, data_dir),
        _ITEM_KEYS,
        "valuenum",
        distinct_count_cols,
        patients_df,
    )


def approx_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients and admissions per item."""
    distinct_count_cols = {"approx_subjects": PATIENT, "approx_admissions": ADMISSION}
    return approx_coverage(
        _load_all_events(spark, data_dir), _ITEM_KEYS, distinct_count_cols
    )


def user_first_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's first seven days by event type, reusing the time-window operators on non-clinical data."""
    events_df = read_table(spark, data_dir, USER_EVENTS).dropna(
        subset=["user_id", "ts", "event_type"]
    )
    first_seen_df = events_df.groupBy("user_id").agg(F.min("ts").alias("first_seen"))
    first_week_df = join_events_in_window(
        events_df, first_seen_df, ["user_id"], "ts", "first_seen", hours=7 * 24
    )
    sort_key = F.struct("ts", "event_id", "value")
    return summarize_events(
        first_week_df, ["user_id", "event_type"], "value", sort_key
    ).selectExpr(
        "user_id",
        "event_type",
        "count as n_values",
        "mean as mean_value",
        "min as min_value",
        "max as max_value",
        "std as std_value",
        "first as start_value",
        "last as end_value",
        "delta",
    )


def _load_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    common_cols = "itemid", PATIENT, ADMISSION, "valuenum"
    return union_by_name(
        read_table(spark, data_dir, table).select(
            F.lit(source).alias("source"), *common_cols
        )
        for source, table in {"chart": CHARTEVENTS, "lab": LABEVENTS}.items()
    )

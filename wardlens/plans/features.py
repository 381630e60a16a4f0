"""Feature engineering for the first hours of a stay: demographics, body size, vitals, labs and diagnosis history.

``cohort`` is a DataFrame with one row per stay, containing the ``STAY_KEYS`` columns and ``intime``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.clinical import age_at, bmi, gender_code
from wardlens.functions.icd import CHAPTER_NAMES, icd_chapter
from wardlens.functions.times import days_between, time_sort_key, window_end
from wardlens.functions.values import is_finite
from wardlens.operators.concepts import Item, concept_names, map_concepts
from wardlens.operators.episodes import category_counts, join_prior_episodes
from wardlens.operators.events import (
    BASIC_STATISTICS,
    TREND_STATISTICS,
    compute_event_trends,
    join_events_in_window,
    summarize_events,
    build_pivot_columns,
    pivot_summary,
)
from wardlens.operators.relational import (
    JoinFn,
    left_join_all,
    join_hot_keys,
    join_plainly,
)
from wardlens.plans.cohort import COHORT, deduplicate_stays
from wardlens.plans.study import (
    ADMISSION,
    AS_PUBLISHED,
    BMI_LIMITS,
    BODY_SIZE_ITEMS,
    PATIENT,
    STAY,
    STAY_KEYS,
    Study,
)
from wardlens.sources.schemas import STUDY_TABLES
from wardlens.sources.stages import Run, Stage
from wardlens.sources.tables import SourceTables, get_table_fingerprints

FEATURES = "features"

_FEATURE_SETTINGS = (
    "window_hours",
    "body_size_hours",
    "labs_in_time_order",
    "true_temperature_units",
    "true_lactate",
    "earlier_admissions_only",
    "three_digit_icd9",
    "all_icd10_cancers",
)
_BODY_SIZE_COLUMNS = {
    concept: (concept, "first") for concept in concept_names(BODY_SIZE_ITEMS)
}
_CHAPTER_COLUMNS = {chapter: f"prev_dx_{chapter}_count" for chapter in CHAPTER_NAMES}


def demographic_features(
    cohort: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Return gender code and age at admission for stays with a matching patient and admission."""
    joined = (
        cohort.select(*STAY_KEYS)
        .join(patients, PATIENT)
        .join(admissions, [PATIENT, ADMISSION])
    )
    age = age_at("admittime", "anchor_age", "anchor_year")
    return joined.select(
        *STAY_KEYS, gender_code("gender").alias("gender_numeric"), age.alias("age")
    )


def vitals_in_window(
    chart_events: DataFrame, stays: DataFrame, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Return the vital signs in each stay's observation window, as ``concept`` and ``value``."""
    vitals = map_concepts(chart_events, study.vital_items)
    return join_events_in_window(
        vitals, stays, STAY_KEYS, "charttime", "intime", study.window_hours
    )


def labs_in_window(
    lab_events: DataFrame,
    stays: DataFrame,
    study: Study = AS_PUBLISHED,
    join: JoinFn = join_plainly,
) -> DataFrame:
    """Return the lab results from each stay's admission that fall in the stay's observation window."""
    return join_events_in_window(
        lab_events,
        stays,
        [PATIENT, ADMISSION],
        "charttime",
        "intime",
        study.window_hours,
        join,
    )


def vital_summaries(
    chart_events: DataFrame, stays: DataFrame, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Compute five summary statistics per stay and vital sign measured in the observation window."""
    return summarize_events(
        vitals_in_window(chart_events, stays, study), [STAY, "concept"], "value"
    )


def vital_features(
    chart_events: DataFrame, cohort: DataFrame, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Pivot :func:`vital_summaries` into columns, keeping every stay."""
    return _left_join_to_cohort(
        cohort,
        pivot_summary(
            vital_summaries(chart_events, cohort, study),
            STAY,
            "concept",
            _vital_pivot_columns(study),
        ),
    )


def bmi_features(
    chart_events: DataFrame, cohort: DataFrame, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Return the earliest plausible height and weight and their BMI, dropping stays without a plausible BMI."""
    body_sizes = _with_bmi(
        pivot_summary(
            _summarize_chart_events(chart_events, cohort, study, BODY_SIZE_ITEMS),
            STAY,
            "concept",
            _BODY_SIZE_COLUMNS,
        )
    )
    return _left_join_to_cohort(cohort, body_sizes).dropna(subset="bmi")


def lab_features(
    lab_events: DataFrame, cohort: DataFrame, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Compute eight summary statistics per lab test, keeping every stay."""
    return _left_join_to_cohort(cohort, _pivot_lab_summaries(lab_events, cohort, study))


def lab_trends(
    lab_events: DataFrame,
    stays: DataFrame,
    study: Study = AS_PUBLISHED,
    join: JoinFn = join_plainly,
) -> DataFrame:
    """Apply :func:`compute_event_trends` per stay and item to the finite lab results in the observation window.

    A cohort has one stay per admission. If many stays of an admission can overlap, pass a salted ``join``.
    """
    lab_results = labs_in_window(
        lab_events.filter(is_finite("valuenum")), stays, study, join
    )
    return compute_event_trends(
        lab_results, [STAY, "itemid"], "charttime", "row_seq", "valuenum"
    )


def join_prior_admissions(
    stays: DataFrame, admissions: DataFrame, join: JoinFn = join_hot_keys
) -> DataFrame:
    """Join each stay to the patient's admissions that began before it, flagging its own as ``is_current``."""
    index_stays = stays.select(
        PATIENT, STAY, "intime", F.col(ADMISSION).alias("own_admission")
    )
    return join_prior_episodes(
        index_stays, admissions, PATIENT, "intime", "admittime", join
    ).select(
        STAY,
        ADMISSION,
        "admittime",
        (F.col(ADMISSION) == F.col("own_admission")).alias("is_current"),
        days_between("admittime", "intime").alias("days_before"),
    )


def history_features(
    cohort: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    study: Study = AS_PUBLISHED,
) -> DataFrame:
    """Count prior diagnoses for every stay, in total and by ICD chapter, and flag stays that have any."""
    return _with_history_totals(
        _left_join_to_cohort(
            cohort, _chapter_counts(cohort, admissions, diagnoses, study)
        )
    )


def demographic_block(
    cohort: DataFrame, sources: SourceTables, study: Study
) -> DataFrame:
    """Build the gender and age feature block. Like every block, it has at most one row per stay."""
    return demographic_features(cohort, sources.patients, sources.admissions).drop(
        PATIENT, ADMISSION
    )


def chart_block(cohort: DataFrame, sources: SourceTables, study: Study) -> DataFrame:
    """Build the BMI and vital signs feature block."""
    summary = _summarize_chart_events(
        sources.chartevents, cohort, study, BODY_SIZE_ITEMS + study.vital_items
    )
    vital_columns = _vital_pivot_columns(study)
    return _with_bmi(
        pivot_summary(summary, STAY, "concept", _BODY_SIZE_COLUMNS | vital_columns)
    ).select(STAY, "bmi", *vital_columns)


def lab_block(cohort: DataFrame, sources: SourceTables, study: Study) -> DataFrame:
    """Build the lab statistics feature block."""
    return _pivot_lab_summaries(sources.labevents, cohort, study)


def history_block(
    cohort: DataFrame, sources: SourceTables, study: Study, join: JoinFn = join_hot_keys
) -> DataFrame:
    """Build the feature block of diagnosis counts by ICD chapter."""
    return _chapter_counts(
        cohort, sources.admissions, sources.diagnoses_icd, study, join
    )


FEATURE_BLOCKS = (demographic_block, chart_block, lab_block, history_block)


def assemble_features(cohort: DataFrame, blocks: Iterable[DataFrame]) -> DataFrame:
    """Left-join the outputs of :data:`FEATURE_BLOCKS` to the cohort, keeping every stay."""
    return _move_keys_first(_with_history_totals(left_join_all(cohort, blocks, STAY)))


def build_feature_matrix(
    cohort: DataFrame, sources: SourceTables, study: Study = AS_PUBLISHED
) -> DataFrame:
    """Return the cohort's columns and all 185 features. Each event table is scanned once."""
    return assemble_features(
        cohort, (build_block(cohort, sources, study) for build_block in FEATURE_BLOCKS)
    )


def feature_groups(study: Study = AS_PUBLISHED) -> dict[str, list[str]]:
    """Return the feature column names, grouped by category."""
    return {
        "demographics": ["gender_numeric", "age"],
        "bmi": ["bmi"],
        "vitals": list(_vital_pivot_columns(study)),
        "labs": list(_lab_pivot_columns(study)),
        "history": [
            "prev_dx_count_total",
            *_CHAPTER_COLUMNS.values(),
            "has_previous_admission_with_dx",
        ],
    }


def feature_names(study: Study = AS_PUBLISHED) -> list[str]:
    """Return all feature column names."""
    return [name for names in feature_groups(study).values() for name in names]


def features_job(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    study: Study = AS_PUBLISHED,
    resume: bool = False,
) -> Run:
    """Build the feature matrix for the stored cohort and write it to the ``features`` table."""
    cohort_run = Stage(spark, out_dir, COHORT).require()

    def build(run: Run) -> None:
        cohort = run.write_table(
            COHORT, deduplicate_stays(cohort_run.read_table(COHORT))
        )
        run.write_table(
            FEATURES,
            build_feature_matrix(cohort, SourceTables.read(spark, source_dir), study),
        )

    source_fingerprints = get_table_fingerprints(spark, source_dir, STUDY_TABLES)
    recipe = {
        "sources": source_fingerprints,
        "cohort": cohort_run.path,
        **study.settings(*_FEATURE_SETTINGS),
    }
    return Stage(spark, out_dir, FEATURES).produce(build, recipe, resume)


def _vital_pivot_columns(study: Study) -> dict[str, tuple[str, str]]:
    return build_pivot_columns(concept_names(study.vital_items), BASIC_STATISTICS)


def _lab_pivot_columns(study: Study) -> dict[str, tuple[str, str]]:
    return build_pivot_columns(
        concept_names(study.lab_items), BASIC_STATISTICS + TREND_STATISTICS
    )


def _summarize_chart_events(
    chart_events: DataFrame, cohort: DataFrame, study: Study, items: Sequence[Item]
) -> DataFrame:
    """Aggregate body sizes and vitals per stay and concept, with one scan and one join of the largest table.

    Body sizes match on the stay ID alone and use the longer window; vital signs must match all three stay keys.
    """
    stays = cohort.select(
        STAY,
        "intime",
        F.col(PATIENT).alias("own_patient"),
        F.col(ADMISSION).alias("own_admission"),
        window_end("intime", study.window_hours).alias("vitals_end"),
        window_end("intime", study.body_size_hours).alias("body_size_end"),
    )
    max_window_hours = max(study.body_size_hours, study.window_hours)
    window_events = join_events_in_window(
        map_concepts(chart_events, items),
        stays,
        [STAY],
        "charttime",
        "intime",
        max_window_hours,
    )

    event_time = F.col("charttime")
    is_body_size = F.col("itemid").isin([item.code for item in BODY_SIZE_ITEMS])
    keys_match = (F.col(PATIENT) == F.col("own_patient")) & (
        F.col(ADMISSION) == F.col("own_admission")
    )
    cutoff_time = F.when(is_body_size, F.col("body_size_end")).when(
        keys_match, F.col("vitals_end")
    )
    sort_key = F.when(is_body_size, time_sort_key(event_time, "row_seq", "priority"))
    return summarize_events(
        window_events.filter(event_time <= cutoff_time),
        [STAY, "concept"],
        "value",
        sort_key,
    )


def _with_bmi(body_sizes: DataFrame) -> DataFrame:
    raw_bmi = bmi("height_cm", "weight_kg")
    return body_sizes.withColumn("bmi", F.when(raw_bmi.between(*BMI_LIMITS), raw_bmi))


def _pivot_lab_summaries(
    lab_events: DataFrame, cohort: DataFrame, study: Study
) -> DataFrame:
    lab_results = labs_in_window(
        map_concepts(lab_events, study.lab_items), cohort, study
    )
    sort_key = (
        time_sort_key("charttime", "row_seq")
        if study.labs_in_time_order
        else F.col("row_seq")
    )
    return pivot_summary(
        summarize_events(lab_results, [STAY, "concept"], "value", sort_key),
        STAY,
        "concept",
        _lab_pivot_columns(study),
    )


def _chapter_counts(
    cohort: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    study: Study,
    join: JoinFn = join_hot_keys,
) -> DataFrame:
    """Count diagnoses per stay and ICD chapter, pre-aggregating by admission to avoid shuffling individual rows."""
    chapter = icd_chapter(
        "icd_code", "icd_version", study.three_digit_icd9, study.all_icd10_cancers
    )
    prior_admissions = join_prior_admissions(cohort, admissions, join)
    if study.earlier_admissions_only:
        prior_admissions = prior_admissions.filter(~F.col("is_current"))
    diagnosis_counts = prior_admissions.join(
        category_counts(diagnoses, ADMISSION, chapter, _CHAPTER_COLUMNS), ADMISSION
    )
    return diagnosis_counts.groupBy(STAY).agg(
        *(F.sum(name).alias(name) for name in _CHAPTER_COLUMNS.values())
    )


def _with_history_totals(df: DataFrame) -> DataFrame:
    chapter_columns = list(_CHAPTER_COLUMNS.values())
    total_expr = " + ".join(chapter_columns)
    return df.fillna(0, chapter_columns).selectExpr(
        f"* except ({', '.join(chapter_columns)})",
        f"{total_expr} as prev_dx_count_total",
        *chapter_columns,
        f"int({total_expr} > 0) as has_previous_admission_with_dx",
    )


def _left_join_to_cohort(cohort: DataFrame, block: DataFrame) -> DataFrame:
    return _move_keys_first(left_join_all(cohort.select(*STAY_KEYS), [block], STAY))


def _move_keys_first(df: DataFrame) -> DataFrame:
    return df.selectExpr(*STAY_KEYS, f"* except ({', '.join(STAY_KEYS)})")

"""DuckDB reference SQL for :mod:`wardlens.queries.features`."""

from wardlens.functions.icd import CHAPTER_NAMES, CHAPTERS
from wardlens.plans.features import feature_names
from wardlens.plans.study import AS_PUBLISHED, CORRECTED, Study
from wardlens.queries.cohort_sql import COHORT_CTES
from wardlens.queries.events_sql import CANONICAL_MEASUREMENTS_SQL
from wardlens.queries.preparation_sql import PREPROCESSING_CTES

_BASIC_AGGREGATES = {
    "mean": "avg(value)",
    "min": "min(value)",
    "max": "max(value)",
    "std": "stddev_samp(value)",
}
_COUNT_AGGREGATE = {"count": "sum((value IS NOT NULL)::INT)"}


def _cohort_table_name(study: Study) -> str:
    return "corrected_cohort" if study.whole_first_stay else "cohort"


def _concept_sql(items) -> str:
    return (
        "CASE itemid "
        + " ".join(f"WHEN {item.code} THEN '{item.concept}'" for item in items)
        + " END"
    )


def vital_readings_sql(stays_table: str, study: Study = AS_PUBLISHED) -> str:
    """Build SQL for the vital sign readings in the first six hours of each stay, with their concept names."""
    fahrenheit_item_id = 223761 if study.true_temperature_units else 223762
    return f"""
    SELECT stay_id, {_concept_sql(study.vital_items)} AS concept,
           CASE WHEN NOT isfinite(valuenum) THEN NULL
                WHEN itemid = {fahrenheit_item_id} THEN (valuenum - 32) * 5 / 9 ELSE valuenum END AS value
    FROM chartevents JOIN {stays_table} USING (subject_id, hadm_id, stay_id)
    WHERE concept IS NOT NULL AND charttime BETWEEN intime AND intime + INTERVAL 6 HOUR
    """


def _pivot_sql(
    readings_sql: str, items, aggregates: dict[str, str], study: Study
) -> str:
    columns = ",\n".join(
        (
            f"({aggregate} FILTER (concept = '{concept}'))::{'BIGINT' if name == 'count' else 'DOUBLE'} AS {concept}_{name}"
            if name != "delta"
            else f"{concept}_last - {concept}_first AS {concept}_delta"
        )
        for concept in sorted({item.concept for item in items})
        for name, aggregate in aggregates.items()
    )
    return f"""
    SELECT subject_id, hadm_id, stay_id, {columns}
    FROM {_cohort_table_name(study)} LEFT JOIN ({readings_sql}) USING (stay_id) GROUP BY subject_id, hadm_id, stay_id
    """


def _vitals_sql(study: Study) -> str:
    return _pivot_sql(
        vital_readings_sql(_cohort_table_name(study), study),
        study.vital_items,
        _BASIC_AGGREGATES | _COUNT_AGGREGATE,
        study,
    )


def _labs_sql(study: Study) -> str:
    readings_sql = f"""
    SELECT stay_id, row_seq, charttime, {_concept_sql(study.lab_items)} AS concept,
           CASE WHEN isfinite(valuenum) THEN valuenum END AS value
    FROM labevents JOIN {_cohort_table_name(study)} USING (subject_id, hadm_id)
    WHERE charttime BETWEEN intime AND intime + INTERVAL 6 HOUR
    """
    sort_key = "(charttime, row_seq)" if study.labs_in_time_order else "row_seq"
    trend_aggregates = {
        "first": f"arg_min(value, {sort_key})",
        "last": f"arg_max(value, {sort_key})",
        "delta": "",
    }
    return _pivot_sql(
        readings_sql,
        study.lab_items,
        _BASIC_AGGREGATES | _COUNT_AGGREGATE | trend_aggregates,
        study,
    )


def _demographics_sql(study: Study) -> str:
    return f"""
    SELECT subject_id, hadm_id, stay_id, CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender_numeric,
           if(years > 89, 90, years)::INT AS age
    FROM (
        SELECT *, anchor_age + year(admittime) - anchor_year AS years
        FROM {_cohort_table_name(study)} JOIN patients USING (subject_id) JOIN admissions USING (subject_id, hadm_id)
    )
    """


def _bmi_sql(study: Study) -> str:
    def first_valid_value_sql(
        item_ids: list[int],
        imperial_id: int,
        unit_factor: float,
        lower: int,
        upper: int,
    ) -> str:
        value_expr = f"valuenum * if(itemid = {imperial_id}, {unit_factor}::DOUBLE, 1)"
        return f"""first({value_expr} ORDER BY charttime, list_position({item_ids}, itemid), row_seq)
                   FILTER (itemid IN {item_ids} AND {value_expr} > {lower} AND {value_expr} < {upper})"""

    return f"""
    SELECT * FROM (
        SELECT c.subject_id, c.hadm_id, stay_id,
               {first_valid_value_sql([226730, 226707], 226707, 2.54, 50, 250)} AS height_cm,
               {first_valid_value_sql([226512, 224639, 226531], 226531, 0.453592, 20, 300)} AS weight_kg,
               weight_kg / ((height_cm / 100) * (height_cm / 100)) AS bmi
        FROM {_cohort_table_name(study)} c JOIN chartevents USING (stay_id)
        WHERE charttime BETWEEN intime AND intime + INTERVAL 24 HOUR GROUP BY 1, 2, 3
    ) WHERE bmi BETWEEN 10 AND 70
    """


def _chapters_sql(study: Study) -> str:
    code_num = f"try_cast(regexp_extract(icd_code, '^[0-9]{'{1,3}' if study.three_digit_icd9 else '+'}') AS DOUBLE)"
    icd9_cases = " ".join(
        f"WHEN {code_num} BETWEEN {c.icd9_first} AND {c.icd9_last} THEN '{c.name}'"
        for c in CHAPTERS
    )
    prefixes = {c.name: c.icd10_prefixes.replace(" ", "|") for c in CHAPTERS}
    if study.all_icd10_cancers:
        prefixes["neoplasms"] += "|C"
    icd10_cases = " ".join(
        f"WHEN regexp_matches(icd_code, '^({p}|{p.lower()})') THEN '{c}'"
        for c, p in prefixes.items()
    )
    return f"""
    SELECT *, CASE WHEN coalesce(icd_version, 0) NOT IN (9, 10) THEN 'unknown_version'
                   WHEN coalesce(icd_code, '') = '' THEN 'unknown'
                   WHEN icd_version = 10 THEN CASE {icd10_cases} ELSE 'other_icd10' END
                   WHEN regexp_matches(icd_code, '[vVeE]') THEN 'other_icd9' {icd9_cases} ELSE 'other_icd9' END AS chapter
    FROM diagnoses_icd
    """


def _history_sql(study: Study) -> str:
    count_exprs = ", ".join(
        f"count(*) FILTER (chapter = '{name}') AS prev_dx_{name}_count"
        for name in CHAPTER_NAMES
    )
    return f"""
    SELECT c.subject_id, c.hadm_id, stay_id, count(chapter) AS prev_dx_count_total, {count_exprs},
           (count(chapter) > 0)::INT AS has_previous_admission_with_dx
    FROM {_cohort_table_name(study)} c
    LEFT JOIN admissions a ON a.subject_id = c.subject_id AND admittime < intime
                              {"AND a.hadm_id <> c.hadm_id" if study.earlier_admissions_only else ""}
    LEFT JOIN ({_chapters_sql(study)}) d ON d.hadm_id = a.hadm_id GROUP BY 1, 2, 3
    """


def feature_matrix_sql(study: Study, ctes: str = COHORT_CTES) -> str:
    """Build SQL for the labelled feature matrix; ``ctes`` must define the cohort and ``deaths`` tables."""
    feature_joins = "\n".join(
        f"LEFT JOIN ({build_sql(study)}) USING (subject_id, hadm_id, stay_id)"
        for build_sql in (
            _demographics_sql,
            _bmi_sql,
            _vitals_sql,
            _labs_sql,
            _history_sql,
        )
    )
    return f"""
    WITH {ctes}
    SELECT * EXCLUDE (height_cm, weight_kg), (deathtime IS NOT NULL)::INT AS mortality
    FROM {_cohort_table_name(study)} LEFT JOIN deaths USING (subject_id, hadm_id, stay_id) {feature_joins}
    """


def unpivot_matrix_sql(matrix_sql: str) -> str:
    """Build SQL that unpivots a feature matrix to one row per stay and feature."""
    feature_exprs = ", ".join(f"{name}::DOUBLE AS {name}" for name in feature_names())
    return f"""
    SELECT * FROM (SELECT stay_id, subject_id, mortality, {feature_exprs} FROM ({matrix_sql}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(feature_names())}))
    """


DEMOGRAPHICS_SQL = f"WITH {COHORT_CTES} {_demographics_sql(AS_PUBLISHED)}"
BMI_SQL = f"WITH {COHORT_CTES} {_bmi_sql(AS_PUBLISHED)}"
VITAL_FEATURES_SQL = f"WITH {COHORT_CTES} {_vitals_sql(AS_PUBLISHED)}"
LAB_FEATURES_SQL = f"WITH {COHORT_CTES} {_labs_sql(AS_PUBLISHED)}"
DIAGNOSIS_CHAPTERS_SQL = _chapters_sql(AS_PUBLISHED)
HISTORY_SQL = f"WITH {COHORT_CTES} {_history_sql(AS_PUBLISHED)}"
CORRECTED_HISTORY_SQL = f"WITH {COHORT_CTES} {_history_sql(CORRECTED)}"
FEATURE_MATRIX_SQL = feature_matrix_sql(AS_PUBLISHED)
CORRECTED_FEATURE_MATRIX_SQL = feature_matrix_sql(CORRECTED)

# CTE that unpivots the feature matrix to one row per stay and feature, rounded to nine decimal places.
MATRIX_LONG_CTE = f"""
cells AS (
    SELECT stay_id, mortality, feature, round(raw, 9) AS value
    FROM (
        SELECT stay_id, mortality, COLUMNS(* EXCLUDE (
            subject_id, hadm_id, stay_id, first_careunit, last_careunit,
            intime, outtime, los_hours, deathtime, mortality
        ))::DOUBLE FROM ({FEATURE_MATRIX_SQL})
    ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (stay_id, mortality))))
)
"""

DESIGN_MATRIX_SQL = f"WITH {MATRIX_LONG_CTE}, {PREPROCESSING_CTES} SELECT stay_id, feature, mortality, z FROM scaled"

EARLY_VITALS_SQL = f"""
WITH {COHORT_CTES},
per_stay AS (
    SELECT stay_id, concept, avg(value) AS value FROM ({vital_readings_sql("cohort")}) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT concept AS vital, (deathtime IS NOT NULL)::INT AS mortality,
       count(*) AS n_stays, avg(value) AS mean, stddev_samp(value) AS sd
FROM per_stay JOIN cohort USING (stay_id) LEFT JOIN deaths USING (subject_id, hadm_id, stay_id) GROUP BY ALL
"""


def lab_trends_sql(stays_table: str) -> str:
    """Build SQL for the earliest and latest lab result per stay and item within the first six hours."""
    return f"""
    SELECT stay_id, itemid, count(*) AS n_values, min(charttime) AS start_time, max(charttime) AS end_time,
           first(valuenum ORDER BY charttime, row_seq) AS start_value,
           last(valuenum ORDER BY charttime, row_seq) AS end_value, end_value - start_value AS delta
    FROM labevents JOIN {stays_table} USING (subject_id, hadm_id)
    WHERE isfinite(valuenum) AND charttime BETWEEN intime AND intime + INTERVAL 6 HOUR GROUP BY 1, 2
    """


LAB_TRENDS_SQL = f"WITH {COHORT_CTES} {lab_trends_sql('corrected_cohort')}"

PRIOR_ADMISSIONS_SQL = """
SELECT stay_id, a.hadm_id, admittime, a.hadm_id = s.hadm_id AS is_current,
       (epoch_us(intime) - epoch_us(admittime)) / 86400e6 AS days_before,
       (SELECT count(*) FROM diagnoses_icd d WHERE d.hadm_id = a.hadm_id) AS n_diagnoses
FROM icustays s JOIN admissions a USING (subject_id) WHERE admittime < intime
"""

HOURLY_SERIES_SQL = f"""
WITH {COHORT_CTES},
readings AS (
    SELECT *, (epoch_us(charttime) - epoch_us(intime)) / 3600e6 AS hours, least(floor(hours), 5) AS own_hour FROM (
        SELECT stay_id, intime, concept AS measurement, charttime, row_seq, canonical_value AS value
        FROM ({CANONICAL_MEASUREMENTS_SQL}) JOIN chartevents USING (row_seq, stay_id, charttime)
        JOIN corrected_cohort USING (subject_id, hadm_id, stay_id)
        UNION ALL
        SELECT stay_id, intime, {_concept_sql(CORRECTED.lab_items)}, charttime, row_seq, valuenum
        FROM labevents JOIN corrected_cohort USING (subject_id, hadm_id) WHERE isfinite(valuenum)
    ) WHERE charttime BETWEEN intime AND intime + INTERVAL 6 HOUR
),
grid AS (
    SELECT stay_id, measurement, hour_no::INT AS hour_no FROM corrected_cohort, range(6) hours(hour_no),
    unnest({sorted({item.concept for item in CORRECTED.vital_items + CORRECTED.lab_items})}) names(measurement)
)
SELECT g.stay_id, g.measurement, hour_no, count(value) FILTER (own_hour = hour_no) AS n_values,
       avg(value) FILTER (own_hour = hour_no) AS mean_value, arg_max(value, (charttime, row_seq)) AS latest_value,
       hour_no + 1 - max(hours) AS hours_since
FROM grid g LEFT JOIN readings r ON r.stay_id = g.stay_id AND r.measurement = g.measurement AND own_hour <= hour_no
GROUP BY 1, 2, 3
"""

"""Schemas of the input tables. File columns are matched to them by name."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from wardlens.errors import MissingInput

ID, TIME = "bigint", "timestamp_ntz"


@dataclass(frozen=True)
class TableSchema:
    """Column names and types of a table.

    ``optional`` columns are read as null when missing from a file. In CSV files, malformed timestamps in
    ``lenient_times`` columns become null, while any other malformed value fails the job.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    csv_folder: str | None = None
    lenient_times: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that every file must have."""
        return [name for name in self.columns if name not in self.optional]


def require_columns(
    actual_cols: Collection[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise ``MissingInput`` listing all missing required columns, if there are any."""
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingInput(f"{source} lacks the column(s) {', '.join(missing_cols)}.")


PATIENTS = TableSchema(
    "patients",
    {"subject_id": ID, "gender": "string", "anchor_age": "int", "anchor_year": "int"},
    csv_folder="hosp",
)
ADMISSIONS = TableSchema(
    "admissions",
    {
        "hadm_id": ID,
        "subject_id": ID,
        "admittime": TIME,
        "dischtime": TIME,
        "admission_type": "string",
    },
    optional=("dischtime", "admission_type"),
    csv_folder="hosp",
)
ICUSTAYS = TableSchema(
    "icustays",
    {
        "subject_id": ID,
        "hadm_id": ID,
        "stay_id": ID,
        "first_careunit": "string",
        "last_careunit": "string",
        "intime": TIME,
        "outtime": TIME,
    },
    optional=("first_careunit", "last_careunit"),
    csv_folder="icu",
    lenient_times=("intime", "outtime"),
)
LABEL_DEATH = TableSchema(
    "label_death",
    {"subject_id": ID, "hadm_id": ID, "stay_id": ID, "deathtime": TIME},
    csv_folder="label",
)
CHARTEVENTS = TableSchema(
    "chartevents",
    {
        "row_seq": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "stay_id": ID,
        "itemid": "int",
        "charttime": TIME,
        "storetime": TIME,
        "valuenum": "double",
        "valueuom": "string",
    },
    optional=("row_seq", "storetime", "valueuom"),
    csv_folder="icu",
)
LABEVENTS = TableSchema(
    "labevents",
    {
        "row_seq": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "itemid": "int",
        "charttime": TIME,
        "storetime": TIME,
        "valuenum": "double",
        "valueuom": "string",
        "comments": "string",
    },
    optional=("row_seq", "storetime", "valueuom", "comments"),
    csv_folder="hosp",
)
DIAGNOSES = TableSchema(
    "diagnoses_icd",
    {"hadm_id": ID, "seq_num": "int", "icd_code": "string", "icd_version": "int"},
    optional=("seq_num",),
    csv_folder="hosp",
)
STUDY_TABLES = (
    PATIENTS,
    ADMISSIONS,
    ICUSTAYS,
    LABEL_DEATH,
    CHARTEVENTS,
    LABEVENTS,
    DIAGNOSES,
)

STAY_FEED = TableSchema(
    "stay_feed", {"line_no": ID, "received_at": TIME, "raw_line": "string"}
)

# Stay identifier and metadata columns in a feature file. Apart from these and the label, all columns are numeric.
STAY_COLUMNS = {
    **ICUSTAYS.columns,
    "gender": "string",
    "admittime": TIME,
    "deathtime": TIME,
}

_REGISTRY_FEATURE_TYPES = {
    "age": "int",
    "gender_numeric": "int",
    "bmi": "double",
    "heart_rate_mean": "double",
    "heart_rate_std": "double",
    "heart_rate_count": "int",
    "respiratory_rate_mean": "double",
    "map_mean": "double",
    "temperature_mean": "double",
    "sbp_mean": "double",
    "sbp_min": "double",
    "sbp_max": "double",
    "spo2_mean": "double",
    "spo2_min": "double",
    "bun_mean": "double",
    "creatinine_mean": "double",
    "creatinine_first": "double",
    "creatinine_delta": "double",
    "creatinine_count": "int",
    "glucose_lab_mean": "double",
    "platelets_mean": "double",
    "hemoglobin_mean": "double",
    "wbc_mean": "double",
    "lactate_mean": "double",
    "anion_gap_mean": "double",
    "bilirubin_total_count": "int",
    "sodium_std": "double",
    "prev_dx_count_total": "int",
    "prev_dx_neoplasms_count": "int",
    "prev_dx_unknown_count": "int",
    "prev_dx_unknown_version_count": "int",
    "has_previous_admission_with_dx": "int",
}
REGISTRY_FEATURES = tuple(_REGISTRY_FEATURE_TYPES)
REGISTRY_STAYS = TableSchema(
    "registry_stays",
    {
        "stay_id": ID,
        "subject_id": ID,
        "hadm_id": ID,
        "first_careunit": "string",
        "intime": TIME,
        "los_hours": "double",
        "mortality": "int",
        **_REGISTRY_FEATURE_TYPES,
    },
)
RISK_SCORES = TableSchema(
    "risk_scores",
    {
        "stay_id": ID,
        "model": "string",
        "scored_at": TIME,
        "score": "double",
        "mortality": "int",
    },
)
LINEAR_TERMS = TableSchema(
    "linear_terms",
    {
        "feature": "string",
        "center": "double",
        "spread": "double",
        "coefficient": "double",
    },
)
ENSEMBLE_TREES = TableSchema(
    "ensemble_trees",
    {
        "tree_id": ID,
        "model": "string",
        "nodes": "array<struct<feature:string,threshold:double,left_child:int,right_child:int,"
        "cover:double,leaf_value:double>>",
    },
)
USER_EVENTS = TableSchema(
    "events",
    {
        "event_id": ID,
        "ts": TIME,
        "user_id": ID,
        "event_type": "string",
        "value": "double",
    },
)

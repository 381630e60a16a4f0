"""Configuration for the ICU mortality study: keys, windows, item mappings and hyperparameter search spaces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from wardlens.models.learners import BOOSTED, LOGISTIC, ForestLearner, Settings
from wardlens.models.search import Search, build_param_grid, sample_param_grid
from wardlens.operators.concepts import (
    FAHRENHEIT_TO_CELSIUS,
    INCHES_TO_CM,
    POUNDS_TO_KG,
    SAME_UNIT,
    Item,
)

PATIENT, ADMISSION, STAY = STAY_KEYS = ("subject_id", "hadm_id", "stay_id")
LABEL = "mortality"
CLASS_NAMES = ("Survivors (0)", "Non-survivors (1)")

# Plausible value ranges. Height and weight bounds are exclusive; BMI bounds are inclusive.
HEIGHT_LIMITS = (50, 250)
WEIGHT_LIMITS = (20, 300)
BMI_LIMITS = (10, 70)
# Height and weight chart items, in priority order for breaking timestamp ties.
BODY_SIZE_ITEMS = (
    Item(226730, "height_cm", SAME_UNIT, HEIGHT_LIMITS),
    Item(226707, "height_cm", INCHES_TO_CM, HEIGHT_LIMITS),
    Item(226512, "weight_kg", SAME_UNIT, WEIGHT_LIMITS),
    Item(224639, "weight_kg", SAME_UNIT, WEIGHT_LIMITS),
    Item(226531, "weight_kg", POUNDS_TO_KG, WEIGHT_LIMITS),
)

# Identifiers, timestamps, and columns that would leak the label.
NON_FEATURE_COLUMNS = (
    *STAY_KEYS,
    "gender",
    "intime",
    "outtime",
    "deathtime",
    "los",
    "los_hours",
    "hospital_expire_flag",
    "first_careunit",
    "last_careunit",
    "anchor_year",
    "admittime_year",
    "admittime",
)
# Features with these suffixes are excluded from the baseline characteristics table.
BASELINE_EXCLUDED_SUFFIXES = ("_first", "_last", "_id", "_text", "_time", "_date")

# Features shown as histograms, bar charts and box plots in the descriptive analysis.
HISTOGRAM_FEATURES = ("age", "bmi", "prev_dx_count_total")
BAR_FEATURES = ("gender_numeric", "has_previous_admission_with_dx")
BOX_FEATURES = (
    "heart_rate_mean",
    "respiratory_rate_mean",
    "map_mean",
    "temperature_mean",
    "sbp_mean",
    "spo2_mean",
    "bun_mean",
    "creatinine_mean",
    "glucose_lab_mean",
    "platelets_mean",
    "hemoglobin_mean",
    "wbc_mean",
    "lactate_mean",
)

# Intercept of the saved linear model, which its coefficient table does not include.
SAVED_MODEL_INTERCEPT = -2.0


@dataclass(frozen=True)
class Study:
    """Study protocol settings. The defaults reproduce the published protocol; each flag corrects one of its errors.

    Attributes:
        whole_first_stay: Do not fill an open first stay's end time from a later stay.
        labs_in_time_order: Pick first and last lab results by measurement time instead of file order.
        true_temperature_units: Convert the Fahrenheit item instead of the Celsius one.
        true_lactate: Read lactate from the lactate item instead of a blood gas pressure item.
        earlier_admissions_only: Exclude the current admission's diagnoses, coded at discharge, from the history.
        three_digit_icd9: Classify undotted ICD-9 codes by their three-digit category.
        all_icd10_cancers: Count C50 and above as neoplasms.
        prepare_on_train: Fit clipping bounds, medians and scaling without the held-out stays.
        oversample_in_folds: Oversample within each fold, so synthetic rows are never used for validation.
        neighbour_recall: If set, oversample using approximate nearest neighbours with this recall.
    """

    min_stay_hours: float = 6
    window_hours: float = 6
    body_size_hours: float = 24
    whole_first_stay: bool = False
    labs_in_time_order: bool = False
    true_temperature_units: bool = False
    true_lactate: bool = False
    earlier_admissions_only: bool = False
    three_digit_icd9: bool = False
    all_icd10_cancers: bool = False
    prepare_on_train: bool = False
    oversample_in_folds: bool = False
    neighbour_recall: float | None = None

    def settings(self, *names: str) -> dict[str, object]:
        """Return the named settings, so a stage can record only those it depends on."""
        return {name: getattr(self, name) for name in names}

    @property
    def vital_items(self) -> tuple[Item, ...]:
        """Item definitions for the charted vital signs."""
        return (
            Item(220045, "heart_rate"),
            Item(220210, "respiratory_rate"),
            Item(220052, "map"),
            Item(
                223761,
                "temperature",
                FAHRENHEIT_TO_CELSIUS if self.true_temperature_units else SAME_UNIT,
            ),
            Item(
                223762,
                "temperature",
                SAME_UNIT if self.true_temperature_units else FAHRENHEIT_TO_CELSIUS,
            ),
            Item(220179, "sbp"),
            Item(220180, "dbp"),
            Item(220277, "spo2"),
        )

    @property
    def lab_items(self) -> tuple[Item, ...]:
        """Item definitions for the lab tests."""
        return (
            Item(51006, "bun"),
            Item(50863, "alkaline_phosphatase"),
            Item(50885, "bilirubin_total"),
            Item(50912, "creatinine"),
            Item(50931, "glucose_lab"),
            Item(51265, "platelets"),
            Item(51222, "hemoglobin"),
            Item(51301, "wbc"),
            Item(50824, "sodium"),
            Item(50971, "potassium"),
            Item(50809, "glucose_bg"),
            Item(50813 if self.true_lactate else 50818, "lactate"),
            Item(51221, "hematocrit"),
            Item(50902, "chloride"),
            Item(50882, "bicarbonate"),
            Item(50868, "anion_gap"),
        )


CORRECTIONS = (
    "whole_first_stay",
    "labs_in_time_order",
    "true_temperature_units",
    "true_lactate",
    "earlier_admissions_only",
    "three_digit_icd9",
    "all_icd10_cancers",
    "prepare_on_train",
    "oversample_in_folds",
)

AS_PUBLISHED = Study()
CORRECTED = Study(**dict.fromkeys(CORRECTIONS, True))
PRESETS = {"as_published": AS_PUBLISHED, "corrected": CORRECTED}

# Hyperparameters for fitting each model without tuning.
DEFAULT_HYPERPARAMS: Mapping[str, Settings] = {
    "logistic": {"c": 1.0, "penalty": "l2"},
    "forest": {"numTrees": 100, "maxDepth": 10, "featureSubsetStrategy": "sqrt"},
    "boosted": {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1},
}

# Hyperparameter search spaces.
LOGISTIC_SPACE = {"c": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0), "penalty": ("l1", "l2")}
FOREST_SPACE = {
    "numTrees": (100, 200, 300, 400),
    "maxDepth": (10, 20, 30),
    "minInstancesPerNode": (1, 2, 4),
    "featureSubsetStrategy": ("sqrt", "log2", "all"),
}
BOOSTED_SPACE = {
    "maxIter": (100, 200, 300, 400),
    "stepSize": (0.01, 0.05, 0.1, 0.2),
    "maxDepth": (3, 5, 7, 9),
    "subsamplingRate": (0.6, 0.7, 0.8, 0.9, 1.0),
    "featureSubsetStrategy": ("0.6", "0.7", "0.8", "0.9", "1.0"),
}
RANDOM_SEARCH_CANDIDATES = 25

FULL_SEARCHES: Mapping[str, Search] = {
    "logistic": Search(
        LOGISTIC,
        build_param_grid(LOGISTIC_SPACE),
        "average_precision",
        fallback=DEFAULT_HYPERPARAMS["logistic"],
    ),
    "forest": Search(
        # The best depth and leaf size depend on the row count, so tune and refit without subsampling.
        ForestLearner(max_fit_rows=None),
        sample_param_grid(FOREST_SPACE, RANDOM_SEARCH_CANDIDATES),
        "auc_roc",
        left_out=(
            "unlimited depth (MLlib stops at 30)",
            "least rows to split a node",
            "class weights per bootstrap",
        ),
    ),
    "boosted": Search(
        BOOSTED,
        sample_param_grid(BOOSTED_SPACE, RANDOM_SEARCH_CANDIDATES),
        "auc_roc",
        left_out=("least loss reduction of a split", "least Hessian weight of a child"),
    ),
}

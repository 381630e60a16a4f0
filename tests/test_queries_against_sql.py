"""Test each query that can be expressed in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from wardlens.queries import (
    cohort,
    cohort_sql,
    description,
    description_sql,
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    saved_models,
    saved_models_sql,
)

REFERENCE_SQL = {
    cohort.cohort_select: cohort_sql.COHORT_SQL,
    cohort.cohort_select_corrected: cohort_sql.CORRECTED_COHORT_SQL,
    cohort.cohort_attrition: cohort_sql.ATTRITION_SQL,
    cohort.cohort_class_balance: cohort_sql.CLASS_BALANCE_SQL,
    ingest.source_integrity_report: ingest_sql.INTEGRITY_SQL,
    ingest.stay_feed_parse: ingest_sql.PARSED_FEED_SQL,
    ingest.stay_feed_upsert: ingest_sql.MERGED_STAYS_SQL,
    features.early_vitals_by_outcome: features_sql.EARLY_VITALS_SQL,
    features.demographics: features_sql.DEMOGRAPHICS_SQL,
    features.bmi_features: features_sql.BMI_SQL,
    features.vital_features: features_sql.VITAL_FEATURES_SQL,
    features.lab_features: features_sql.LAB_FEATURES_SQL,
    features.lab_trends_by_time: features_sql.LAB_TRENDS_SQL,
    features.hourly_measurement_series: features_sql.HOURLY_SERIES_SQL,
    features.diagnosis_chapters: features_sql.DIAGNOSIS_CHAPTERS_SQL,
    features.history_features: features_sql.HISTORY_SQL,
    features.history_features_corrected: features_sql.CORRECTED_HISTORY_SQL,
    features.prior_admissions: features_sql.PRIOR_ADMISSIONS_SQL,
    features.feature_matrix: features_sql.FEATURE_MATRIX_SQL,
    features.feature_matrix_corrected: features_sql.CORRECTED_FEATURE_MATRIX_SQL,
    features.study_design_matrix: features_sql.DESIGN_MATRIX_SQL,
    events.lab_events_in_window: events_sql.LABS_IN_WINDOW_SQL,
    events.canonical_measurements: events_sql.CANONICAL_MEASUREMENTS_SQL,
    events.first_reading_after_entry: events_sql.FIRST_READINGS_SQL,
    events.distinct_readings: events_sql.DISTINCT_READINGS_SQL,
    events.measurement_quantiles: events_sql.MEASUREMENT_QUANTILES_SQL,
    events.item_coverage: events_sql.ITEM_COVERAGE_SQL,
    events.user_first_week_features: events_sql.FIRST_WEEK_SQL,
    description.study_table_one: description_sql.STUDY_TABLE_ONE_SQL,
    description.table_one: description_sql.TABLE_ONE_SQL,
    description.table_one_report: description_sql.TABLE_ONE_TEXT_SQL,
    description.feature_kinds: description_sql.FEATURE_KINDS_SQL,
    description.feature_missingness: description_sql.MISSINGNESS_SQL,
    description.welch_tests: description_sql.WELCH_TESTS_SQL,
    description.chi_square_tests: description_sql.CHI_SQUARE_TESTS_SQL,
    description.level_counts: description_sql.LEVEL_COUNTS_SQL,
    description.trimmed_histograms: description_sql.HISTOGRAMS_SQL,
    description.density_curves: description_sql.DENSITIES_SQL,
    description.box_statistics: description_sql.BOX_STATISTICS_SQL,
    preparation.model_feature_selection: preparation_sql.COLUMN_ROLES_SQL,
    preparation.winsorize_features: preparation_sql.WINSORIZED_SQL,
    preparation.median_impute: preparation_sql.IMPUTED_SQL,
    preparation.standardize_features: preparation_sql.STANDARDIZED_SQL,
    preparation.preparation_parameters: preparation_sql.PREPROCESSING_RULES_SQL,
    preparation.balanced_class_weights: preparation_sql.CLASS_WEIGHTS_SQL,
    preparation.minority_neighbours: preparation_sql.MINORITY_NEIGHBOURS_SQL,
    saved_models.linear_model_scoring: saved_models_sql.LINEAR_SCORES_SQL,
    saved_models.tree_model_scoring: saved_models_sql.TREE_SCORES_SQL,
    saved_models.stay_risk_from_records: saved_models_sql.STAY_RISKS_SQL,
    saved_models.linear_shapley_values: saved_models_sql.LINEAR_SHAPLEY_SQL,
    saved_models.attribution_dot_rows: saved_models_sql.DOT_ROWS_SQL,
    saved_models.saved_model_validation: saved_models_sql.VALIDATION_SQL,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_SQL,
    evaluation.class_report: evaluation_sql.CLASSIFICATION_REPORT_SQL,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE_SQL,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE_SQL,
    evaluation.ranking_areas: evaluation_sql.AUC_METRICS_SQL,
    evaluation.roc_area_intervals: evaluation_sql.ROC_AUC_INTERVALS_SQL,
    evaluation.best_thresholds: evaluation_sql.BEST_THRESHOLDS_SQL,
    evaluation.model_calibration: evaluation_sql.CALIBRATION_SQL,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON_SQL,
    evaluation.subgroup_error_analysis: evaluation_sql.SUBGROUP_ERRORS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a mapping of selected queries to futures. They run concurrently, since each leaves most cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]

    def collect_rows(query):
        return query(spark, data_dir).toArrow().to_pylist()

    with ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(collect_rows, query) for query in dict.fromkeys(queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected
    assert_same_rows(results[query].result(), expected)

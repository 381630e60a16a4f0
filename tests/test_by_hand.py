"""Test queries on small inputs against hand-computed results, independently of their reference SQL."""

import pytest
from pytest import approx

from tests.support import INF, NAN, time_at, collect_by_key, write_input_tables
from wardlens.queries import description, evaluation, events, features, ingest

HEART_RATE, CREATININE = 220045, 50912


def ids(subject_id, hadm_id, stay_id=None):
    return {"subject_id": subject_id, "hadm_id": hadm_id, "stay_id": stay_id}


def make_chart_events(*rows):
    return [
        id_fields
        | {
            "row_seq": row_seq,
            "itemid": item_id,
            "charttime": time_at(hours),
            "valuenum": value,
        }
        for row_seq, (id_fields, item_id, hours, value) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    first_stay = ids(1, 10, 100)
    second_stay = ids(1, 11, 101)
    orphan_stay = ids(2, 20, 200)
    scores = [
        (1, 0.9, 1),
        (2, 0.5, 1),
        (3, 0.5, 0),
        (4, 0.1, 0),
        (5, NAN, 1),
        (6, 0.7, None),
    ]
    input_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("by_hand"),
        patients=[{"subject_id": 1}],
        admissions=[
            ids(1, 10) | {"admittime": time_at(-12)},
            ids(1, 11) | {"admittime": time_at(240)},
        ],
        icustays=[
            first_stay | {"intime": time_at(0), "outtime": time_at(48)},
            second_stay | {"intime": time_at(240)},
            orphan_stay | {"intime": time_at(5), "outtime": time_at(4)},
        ],
        label_death=[first_stay, first_stay, first_stay, ids(1, 99, 101)],
        diagnoses_icd=[{"hadm_id": 10}, {"hadm_id": 10}, {"hadm_id": 77}],
        chartevents=make_chart_events(
            (first_stay, HEART_RATE, 0.5, NAN),
            (first_stay, HEART_RATE, 0.5, 80),
            (first_stay, HEART_RATE, 0.5, 90),
            (first_stay, HEART_RATE, -1, 70),
            (first_stay, HEART_RATE, 6, 60),
            (second_stay, HEART_RATE, 264, 55),
            (ids(3, 30, 300), HEART_RATE, 0, 1),
        ),
        labevents=make_chart_events(
            (first_stay, CREATININE, 2.25, 1.5), (ids(1, None), CREATININE, 1, None)
        ),
        events=[
            (1, time_at(0), 7, "view", 1.0),
            (2, time_at(168), 7, "view", 4.0),
            (3, time_at(168, 1), 7, "view", 100.0),
            (4, time_at(1), 7, "buy", INF),
            (5, None, 7, "buy", 3.0),
        ],
        registry_stays=[
            {
                "stay_id": n,
                "first_careunit": "A" if n < 4 else None,
                "age": n,
                "gender_numeric": n % 2,
                "bmi": bmi,
            }
            for n, bmi in enumerate([20, 20, 30, 30, NAN, None], start=1)
        ],
        risk_scores=[
            (stay_id, "tool", time_at(0), score, died)
            for stay_id, score, died in scores
        ],
    )
    return lambda query, *keys: {
        key: row[len(keys) :]
        for key, row in collect_by_key(query(spark, input_dir), *keys).items()
    }


def test_source_integrity(rows_of):
    assert rows_of(ingest.source_integrity_report, "check_name") == {
        "stay_without_patient": (3, 1),
        "stay_without_admission": (3, 1),
        "stay_without_label": (3, 2),
        "stay_missing_time": (3, 1),
        "stay_negative_length": (3, 1),
        "label_without_stay": (4, 1),
        "label_repeated": (4, 2),
        "chart_without_stay": (7, 1),
        "lab_without_admission": (2, 1),
        "diagnosis_without_admission": (3, 1),
    }


def test_distinct_readings(rows_of):
    actual = rows_of(events.distinct_readings, "stay_id", "itemid", "charttime")
    assert len(actual) == 5
    assert actual[100, HEART_RATE, time_at(0.5)] == (0, None, 3, True)
    assert actual[100, HEART_RATE, time_at(6)] == (4, 60, 1, False)


def test_item_coverage(rows_of):
    expected = {("chart", HEART_RATE): (6, 1, 1, 2), ("lab", CREATININE): (2, 1, 1, 1)}
    assert rows_of(events.item_coverage, "source", "itemid") == expected


def test_first_reading_after_entry(rows_of):
    expected = {
        (100, HEART_RATE): (1, time_at(0.5), 80, 30),
        (101, HEART_RATE): (5, time_at(264), 55, 24 * 60),
    }
    assert rows_of(events.first_reading_after_entry, "stay_id", "itemid") == expected


def test_user_first_week_features(rows_of):
    expected = {
        (7, "view"): (2, 2.5, 1, 4, approx(4.5**0.5), 1, 4, 3),
        (7, "buy"): (0, *[None] * 7),
    }
    assert rows_of(events.user_first_week_features, "user_id", "event_type") == expected


def test_prior_admissions(rows_of):
    expected = {
        (100, 10): (time_at(-12), True, 0.5, 2),
        (101, 10): (time_at(-12), False, 10.5, 2),
    }
    assert rows_of(features.prior_admissions, "stay_id", "hadm_id") == expected


def test_hourly_measurement_series(rows_of):
    actual = rows_of(
        features.hourly_measurement_series, "stay_id", "measurement", "hour_no"
    )
    assert len(actual) == 138
    heart_rates = [actual[100, "heart_rate", hour] for hour in (0, 4, 5)]
    assert heart_rates == [(2, 85, 90, 0.5), (0, None, 90, 4.5), (1, 60, 60, 0)]
    assert [actual[100, "creatinine", hour] for hour in (1, 2)] == [
        (0, None, None, None),
        (1, 1.5, 1.5, 0.75),
    ]


def test_feature_kinds(rows_of):
    actual = rows_of(description.feature_kinds, "feature")
    assert actual["age"] == ("continuous", 6, 6, 1, 6, 1, 1)
    assert actual["gender_numeric"] == ("binary", 6, 2, 0, 1, 0, 3)
    assert actual["bmi"] == ("categorical", 4, 2, 20, 30, 20, 2)
    assert actual["bun_mean"] == ("categorical", 0, 0, None, None, None, 0)


def test_feature_missingness(rows_of):
    actual = rows_of(description.feature_missingness, "place")
    assert len(actual) == 15 and actual[1] == ("anion_gap_mean", 6, 1, 29 * 6 + 2)


def test_classification_report(rows_of):
    assert rows_of(evaluation.class_report, "model", "label") == {
        ("tool", "0"): approx((2 / 3, 1, 0.8, 2)),
        ("tool", "1"): approx((1, 0.5, 2 / 3, 2)),
        ("tool", "macro avg"): approx((5 / 6, 0.75, 11 / 15, 4)),
        ("tool", "weighted avg"): approx((5 / 6, 0.75, 11 / 15, 4)),
    }


def test_precision_recall_curve(rows_of):
    actual = rows_of(evaluation.precision_recall_curve, "model", "point_no")
    assert [actual["tool", n] for n in range(4)] == [
        (None, 0, 1),
        (0.9, 0.5, 1),
        (0.5, 1, 2 / 3),
        (0.1, 1, 0.5),
    ]


def test_subgroup_errors(rows_of):
    assert rows_of(
        evaluation.subgroup_error_analysis, "model", "attribute", "subgroup"
    ) == {
        ("tool", "first_careunit", "A"): (3, 2, 0, 1, 0.75),
        ("tool", "first_careunit", None): (1, 0, 0, 0, None),
        ("tool", "gender_numeric", "1"): (2, 1, 0, 1, 1),
        ("tool", "gender_numeric", "0"): (2, 1, 0, 0, 1),
    }

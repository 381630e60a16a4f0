"""Test boundary conditions in feature extraction."""

import pytest
from pytest import approx

from tests.support import INF, NAN, assert_same_rows, time_at, collect_by_key, make_df
from wardlens.functions.times import time_sort_key
from wardlens.operators.events import join_events_in_window
from wardlens.plans import features
from wardlens.plans.study import AS_PUBLISHED, CORRECTED
from wardlens.sources.schemas import (
    ADMISSIONS,
    CHARTEVENTS,
    DIAGNOSES,
    ICUSTAYS,
    LABEVENTS,
    PATIENTS,
)


def make_cohort(spark, n_stays):
    """Create stays numbered from 1, each using its number as subject_id, hadm_id and stay_id."""
    return make_df(
        spark,
        ICUSTAYS.ddl,
        [(n, n, n, None, None, time_at(0), time_at(30)) for n in range(1, n_stays + 1)],
    )


def make_events(spark, schema, readings):
    rows = [
        dict(
            row_seq=row_seq,
            subject_id=n,
            hadm_id=n,
            stay_id=n,
            itemid=item_id,
            charttime=time,
            valuenum=value,
        )
        for row_seq, (n, item_id, time, value) in enumerate(readings)
    ]
    return make_df(spark, schema.ddl, rows)


def test_demographics_cap_age_and_encode_only_exact_gender_codes(spark):
    patients_df = make_df(
        spark,
        PATIENTS.ddl,
        [(1, "M", 88, 2149), (2, "F", 88, 2147), (3, "F ", None, 2150)],
    )
    admissions_df = make_df(
        spark, ADMISSIONS.ddl, [(n, n, time_at(-1), None, None) for n in (1, 2, 3, 4)]
    )
    actual = collect_by_key(
        features.demographic_features(
            make_cohort(spark, 4), patients_df, admissions_df
        ),
        "stay_id",
    )
    assert {n: (row.gender_numeric, row.age) for n, row in actual.items()} == {
        1: (1, 89),
        2: (0, 90),
        3: (None, None),
    }


def test_vitals_include_window_bounds_and_distinguish_missing_rows_from_missing_values(
    spark,
):
    heart_rates = [
        (time_at(0, -1), 70),
        (time_at(0), 80),
        (time_at(6), 100),
        (time_at(6, 1), 120),
    ]
    readings = [(1, 220045, *reading) for reading in heart_rates] + [
        (2, 220045, time_at(1), v) for v in (None, NAN, INF)
    ]
    vitals = collect_by_key(
        features.vital_features(
            make_events(spark, CHARTEVENTS, readings), make_cohort(spark, 3)
        ),
        "stay_id",
    )
    statistics = [
        vitals[1][f"heart_rate_{name}"]
        for name in ("mean", "min", "max", "std", "count")
    ]
    assert statistics == approx([90, 80, 100, 14.142136, 2])
    assert (
        vitals[2].heart_rate_count,
        vitals[2].heart_rate_max,
        vitals[3].heart_rate_count,
    ) == (0, None, None)


@pytest.mark.parametrize(
    "study, extremes", [(AS_PUBLISHED, (2.777778, 98.6)), (CORRECTED, (37, 37))]
)
def test_temperature_unit_conversion(spark, study, extremes):
    chart_df = make_events(
        spark, CHARTEVENTS, [(1, 223761, time_at(1), 98.6), (1, 223762, time_at(2), 37)]
    )
    row = features.vital_features(chart_df, make_cohort(spark, 1), study).first()
    assert (row.temperature_min, row.temperature_max) == approx(extremes)


def test_bmi_uses_earliest_plausible_height_and_weight_without_fallback(spark):
    readings = [
        *[
            (1, 226730, time_at(0), 50),
            (1, 226730, time_at(24), 180),
            (1, 226512, time_at(1), 81),
        ],
        *[(2, 226707, time_at(1), 70), (2, 226531, time_at(1), 154)],
        *[
            (3, 226707, time_at(1), 70),
            (3, 226730, time_at(1), 180),
            (3, 226730, time_at(1), 150),
            (3, 224639, time_at(1), 81),
        ],
        *[
            (4, 226730, time_at(1), 100),
            (4, 226730, time_at(2), 180),
            (4, 226512, time_at(1), 80),
        ],
        *[(5, 226730, time_at(1), 180), (5, 226512, time_at(24, 1), 80)],
    ]
    actual = collect_by_key(
        features.bmi_features(
            make_events(spark, CHARTEVENTS, readings), make_cohort(spark, 5)
        ),
        "stay_id",
    )
    assert {n: row.bmi for n, row in actual.items()} == approx(
        {1: 25, 2: 22.096454, 3: 25}
    )


@pytest.mark.parametrize(
    "study, trend", [(AS_PUBLISHED, (2, 1, -1)), (CORRECTED, (1, 2, 1))]
)
def test_lab_trend_uses_file_order_or_event_time(spark, study, trend):
    readings = [
        (1, 51006, time_at(3), None),
        (1, 51006, time_at(5), 2),
        (1, 51006, time_at(1), 1),
        (1, 51301, time_at(1), 9),
    ]
    row = features.lab_features(
        make_events(spark, LABEVENTS, readings), make_cohort(spark, 1), study
    ).first()
    assert (row.bun_first, row.bun_last, row.bun_delta) == trend
    assert (row.wbc_std, row.wbc_delta, row.sodium_count) == (None, 0, None)


@pytest.mark.parametrize("study, total", [(AS_PUBLISHED, 3), (CORRECTED, 2)])
def test_history_uses_only_admissions_strictly_before_icu_entry(spark, study, total):
    admit_times = {1: time_at(-1), 7: time_at(-9999), 8: time_at(0), 9: None}
    admissions_df = make_df(
        spark,
        ADMISSIONS.ddl,
        [(n, 1, time, None, None) for n, time in admit_times.items()],
    )
    diagnoses_df = make_df(
        spark, DIAGNOSES.ddl, [(n, 1, "486", 9) for n in (1, 7, 7, 8, 9)]
    )
    history = collect_by_key(
        features.history_features(
            make_cohort(spark, 2), admissions_df, diagnoses_df, study
        ),
        "stay_id",
    )
    assert (
        history[1].prev_dx_count_total == history[1].prev_dx_respiratory_count == total
    )
    assert set(history[2][3:]) == {0}


@pytest.mark.parametrize("hours", [0, 0.5, 6, 24, 168])
def test_window_join_matches_nested_loop_join(spark, hours):
    anchors = [
        (key, time_at(start))
        for key in (1, None)
        for start in (-2_000_000, -700, -30, 0, 1.5, 2)
    ] + [(1, None)]
    events = [
        (key, time_at(time / 2))
        for key in (1, 2, None)
        for time in (-4_000_000, *range(-1410, 400, 3), 1, 4)
    ]
    joined_df = join_events_in_window(
        make_df(spark, "key int, time timestamp_ntz", events),
        make_df(spark, "key int, start timestamp_ntz", anchors),
        *(["key"], "time", "start", hours),
    )
    expected = [
        {"key": key, "time": time, "start": start}
        for key, time in events
        for anchor_key, start in anchors
        if key
        and key == anchor_key
        and start
        and 0 <= (time - start).total_seconds() <= hours * 3600
    ]
    assert_same_rows(joined_df, expected)


def test_time_sort_key_orders_by_time_priority_and_tiebreaker(spark):
    times = [
        time_at().min,
        time_at(0, -1e-6),
        time_at(0),
        time_at(0, 1e-6),
        time_at().max,
        None,
    ]
    rows = [
        (time, priority, tiebreaker)
        for time in times
        for priority in (0, 15)
        for tiebreaker in (-(2**63), 0, 2**63 - 1)
    ]
    df = make_df(spark, "time timestamp_ntz, priority int, tie bigint", rows[::-1])
    sorted_rows = (
        df.orderBy(time_sort_key("time", "tie", "priority")).toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in sorted_rows] == rows
